"""PII detection and masking using strict regex patterns and a trained tagger for what they miss."""
