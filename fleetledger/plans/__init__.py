"""Reports and jobs, each a DataFrame plan from declared-schema inputs."""
