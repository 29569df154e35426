"""An ordered journal of the loads that wrote to the log and the days they affected."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count, takewhile

from talkmill.paths import SharedPath
from talkmill.tables.warehouse import validate_batch_id


class LoadJournal:
    """Records each write in two small files, so consumers find new loads without a full scan.

    Days are ISO date strings; None represents rows with a null date.
    """

    def __init__(self, folder: SharedPath):
        self._folder = folder

    @contextmanager
    def writing(self, load_id: str) -> Iterator[set[str | None]]:
        """Record a write before it starts. The caller adds the days written to the yielded set."""
        previous_days, days = self.days_of(load_id), set()
        self._days(load_id).write_text("")
        self._entry(self._length()).publish_text(load_id)
        yield days
        if previous_days is not None:
            self._days(load_id).write_text(json.dumps(list(previous_days | days)))

    def days_of(self, load_id: str) -> set[str | None] | None:
        """Return the days a load wrote to, or None if an interrupted write left them unknown."""
        if not self._days(load_id).exists():
            return set()
        try:
            return set(json.loads(self._days(load_id).read_text()))
        except json.JSONDecodeError:
            return None

    def loads_from(self, position: int) -> list[str]:
        """Return the load ID of each write, skipping the first `position` writes."""
        entries = takewhile(SharedPath.exists, map(self._entry, count(position)))
        return [entry.read_text() for entry in entries]

    def _length(self) -> int:
        def is_unused(position: int) -> bool:
            return not self._entry(position).exists()

        upper_bound = next(filter(is_unused, (2**exponent for exponent in count())))
        return bisect_left(range(upper_bound), True, key=is_unused)

    def _entry(self, position: int) -> SharedPath:
        return self._folder / f"write-{position}"

    def _days(self, load_id: str) -> SharedPath:
        return self._folder / f"days-{validate_batch_id(load_id)}.json"
