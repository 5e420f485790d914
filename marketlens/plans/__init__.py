"""The analyses, profiles, checks and report jobs, each a function of the tables."""
