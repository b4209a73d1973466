"""Main content extraction from web pages using boosted trees over DOM nodes."""
