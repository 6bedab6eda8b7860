"""Errors that callers are expected to handle."""


class DataQualityError(ValueError):
    """A data quality check failed on incoming or stored data."""


class ConfigurationError(ValueError):
    """The settings are incomplete or incompatible with the environment."""


class IncompleteDelivery(DataQualityError):
    """Some input lines of a delivery were not staged as records."""

    def __init__(self, delivery: object, n_lines: int, n_staged: int) -> None:
        super().__init__(
            f"completeness check failed for {delivery}: n_lines={n_lines}, n_staged={n_staged}"
        )
        self.delivery = delivery
        self.n_lines = n_lines
        self.n_staged = n_staged
