"""Extract the main content of web pages by classifying text blocks with a bidirectional LSTM."""
