"""Chain constants and the block ranges used to split work into batches."""

from __future__ import annotations

from dataclasses import dataclass

# First topic of the event Transfer(address,address,uint256).
TRANSFER_SIGNATURE = (
    "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
)
# Sender of mints and recipient of burns.
ZERO_ADDRESS = "0x" + "0" * 40
# Symbol and decimals of the native coin.
NATIVE_ASSET = "ETH"
NATIVE_DECIMALS = 18

# Initial watermark for a new job, and the number of blocks per extraction chunk and scheduled run.
INITIAL_MARK = 19_000_000
CHUNK_BLOCKS = 500
SCHEDULED_RUN_BLOCKS = 1_000


@dataclass(frozen=True)
class BlockRange:
    """Inclusive range of block numbers from `first` to `last`; None leaves that end unbounded.

    Rows with a null block number match only the fully unbounded range.
    """

    first: int | None = None
    last: int | None = None

    def __post_init__(self) -> None:
        if self.is_closed and self.first > self.last:
            raise ValueError(
                f"the range starts at {self.first}, after its end {self.last}"
            )

    @property
    def is_closed(self) -> bool:
        return self.first is not None and self.last is not None

    @property
    def is_everything(self) -> bool:
        return self.first is None and self.last is None

    def covers(self, column: str) -> str:
        """Return a SQL predicate, never null, that checks whether `column` is in this range."""
        if self.is_everything:
            return "true"
        predicates = [f"{column} IS NOT NULL"]
        if self.first is not None:
            predicates.append(f"{column} >= {self.first}")
        if self.last is not None:
            predicates.append(f"{column} <= {self.last}")
        return f"({' AND '.join(predicates)})"

    def overlaps(self, first: int, last: int) -> bool:
        """Return whether this range overlaps the inclusive range from `first` to `last`."""
        meets_lower_bound = self.first is None or self.first <= last
        return meets_lower_bound and (self.last is None or self.last >= first)


ALL_BLOCKS = BlockRange()
