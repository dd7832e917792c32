"""Training run settings and their defaults."""

from __future__ import annotations

from dataclasses import dataclass

# Settings that represent counts and must be at least 1.
COUNT_SETTINGS = (
    "max_length",
    "epochs",
    "batch_size",
    "gradient_accumulation",
    "save_steps",
    "save_total_limit",
    "logging_steps",
    "check_every",
)


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` for the first keyword argument that is less than 1."""
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


@dataclass(frozen=True)
class RunSettings:
    """Settings for a training run. Multi-run jobs use them as defaults for unset values."""

    max_length: int = 256  # tokens per example
    epochs: int = 2
    batch_size: int = 1  # examples per micro-batch
    gradient_accumulation: int = 4  # micro-batches per optimizer step
    save_steps: int = 50  # steps between checkpoints
    save_total_limit: int = 5  # checkpoints to retain
    logging_steps: int = 10  # steps between log entries
    check_every: int = 50  # steps between resource checks
    memory_threshold: float = 0.12  # alert below this fraction of free memory
    cpu_threshold: int = 95  # alert at or above this CPU load, in percent
    seed: int = 42  # determines the shuffle order of every epoch
    encode_batch_size: int = 128  # texts per encoding batch within a task

    def __post_init__(self) -> None:
        require_positive(**{name: getattr(self, name) for name in COUNT_SETTINGS})
        require_positive(encode_batch_size=self.encode_batch_size)

    @property
    def effective_batch(self) -> int:
        """Number of examples per optimizer step."""
        return self.batch_size * self.gradient_accumulation


DEFAULTS = RunSettings()
