"""Feed message streaming and online learning."""
