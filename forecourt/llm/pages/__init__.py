"""Main-text extraction for web pages. `extraction` is the entry point; the other modules support it."""
