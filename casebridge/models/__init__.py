"""Pattern mining and model fitting across all patients."""
