"""End-to-end jobs. Each ``run_*`` function takes paths and is exposed as a ``python -m pulsemill`` subcommand."""
