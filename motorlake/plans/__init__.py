"""Insurance and telemetry business logic, implemented as DataFrame transformations."""
