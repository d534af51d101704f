"""Analysis of the run log that operators recorded while running past cycles manually."""
