"""Business reports and marts on the star schema."""
