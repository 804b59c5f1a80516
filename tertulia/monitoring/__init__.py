"""Service monitoring: metric time series, their dashboard panels, and container logs."""
