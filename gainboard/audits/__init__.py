"""Data quality checks for missing, invalid or implausible report inputs."""
