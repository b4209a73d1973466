"""Quality gates that abort a bad load, and audits that explain what a load did or would do."""
