"""Boundary calculations for sliding event-time windows."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import window

from shopsignal.functions.times import as_column, floor_to_interval

WINDOW_END = "window_end"


@dataclass(frozen=True)
class SlidingWindow:
    """Half-open windows of `size` seconds, starting at every multiple of `slide`.

    A window is identified by its exclusive end. Equal size and slide give tumbling windows.
    """

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def panes(self) -> "SlidingWindow":
        """The largest tumbling windows whose events all belong to the same sliding windows."""
        pane_size = math.gcd(self.size, self.slide)
        return SlidingWindow(pane_size, pane_size)

    def first_end(self, time: Column | str) -> Column:
        """Return the end of the earliest window containing `time`, in epoch seconds."""
        remainder = self.size % self.slide
        return floor_to_interval(as_column(time) - remainder, self.slide) + (
            self.slide + remainder
        )

    def last_end(self, time: Column | str) -> Column:
        """Return the end of the latest window containing `time`, in epoch seconds."""
        return floor_to_interval(time, self.slide) + self.size

    def of(self, timestamp: Column | str) -> Column:
        """Return Spark's built-in window expression for a timestamp, for use in `groupBy`."""
        return window(timestamp, f"{self.size} seconds", f"{self.slide} seconds")
