"""Extract the main content of web pages by classifying DOM blocks with a conditional random field."""
