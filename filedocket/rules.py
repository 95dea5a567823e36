"""Domain constants for the upload process and configuration for file selection."""

from dataclasses import dataclass

# Recognized file types. A district uploads the marker file once its data files are complete.
STUDENT = "student"
COURSE_GRADE = "course_grade"
MARKER = "legacy_transcript"
DATA_TYPES = (STUDENT, COURSE_GRADE)

# Each feed has one listing of stored files, plus one ledger of loaded files per data type.
FEEDS = ("archive", "import", "review")
LEDGER_BY_TYPE = {STUDENT: "student", COURSE_GRADE: "grade"}

# The dataset that each data type is batched into, in dispatch order.
DATASET_BY_TYPE = {STUDENT: "students", COURSE_GRADE: "course_grades"}
DATASETS = tuple(DATASET_BY_TYPE.values())

# Storage event types that modify the store's contents.
PUT = "put"
DELETE = "delete"

# The status that tells the scheduler that a feed has nothing left to load.
END_PROCESS_STATUS = "end process"


@dataclass(frozen=True)
class Rules:
    """Configurable file selection rules.

    Attributes:
        horizon_months: Maximum number of calendar-month boundaries between a file and its marker.
        excluded_districts: Accounts whose files are never loaded.
        batch_size: Maximum number of files assigned to one loader.
    """

    horizon_months: int = 6
    excluded_districts: tuple[str, ...] = ("admin_a", "admin_b")
    batch_size: int = 10

    def __post_init__(self) -> None:
        if self.horizon_months < 0:
            raise ValueError(
                f"horizon_months must not be negative, got {self.horizon_months}"
            )
        if self.batch_size < 1:
            raise ValueError(f"batch_size must be at least 1, got {self.batch_size}")


DEFAULT_RULES = Rules()


def resolve_feed(name: str | None) -> str:
    """Return the feed matching ``name`` case-insensitively. Raises ``ValueError`` if it is missing or unknown."""
    feed = (name or "").lower()
    if feed not in FEEDS:
        error = f"unknown feed {name!r}" if name else "no feed given"
        raise ValueError(f"{error}; choose one of {', '.join(FEEDS)}")
    return feed
