"""Metadata for a log's archive: its location and the progress of each archive move."""

import json
from dataclasses import dataclass
from datetime import date

from talkmill.paths import SharedPath
from talkmill.tables.warehouse import Warehouse, validate_batch_id


@dataclass(frozen=True)
class ArchiveMove:
    """Daily partitions being archived. They can be dropped from the log once `are_copied`."""

    move_id: str
    days: list[date]
    are_copied: bool


class ArchiveMetadata:
    """Metadata files stored with the log, so later jobs find the archive without configuration."""

    def __init__(self, folder: SharedPath):
        self._folder = folder
        self._address = folder / "address.json"

    def address(self) -> tuple[Warehouse, str] | None:
        """Return the archive's warehouse and table name, or None if the log has no archive."""
        if not self._address.exists():
            return None
        *warehouse_args, table_name = json.loads(self._address.read_text())
        return Warehouse(self._folder.spark, *warehouse_args), table_name

    def save_address(self, warehouse: Warehouse, table_name: str) -> None:
        """Register the archive permanently; switching to another would hide the archived IDs."""
        address = [
            warehouse.namespace,
            str(warehouse.folder),
            warehouse.table_format,
            table_name,
        ]
        if not self._address.exists():
            self._address.publish_text(json.dumps(address))
        elif (saved_address := json.loads(self._address.read_text())) != address:
            raise ValueError(f"the log already has another archive: {saved_address}")

    def begin(self, move_id: str, days: list[date]) -> ArchiveMove:
        manifest = self._folder / f"{validate_batch_id(move_id)}.moving"
        manifest.publish_text("\n".join(map(date.isoformat, days)))
        return ArchiveMove(move_id, days, are_copied=False)

    def unfinished(self) -> list[ArchiveMove]:
        moves = []
        for manifest in self._folder.children("*.moving"):
            move_id = manifest.name.removesuffix(".moving")
            days = list(map(date.fromisoformat, manifest.read_text().splitlines()))
            moves.append(
                ArchiveMove(move_id, days, self._past(move_id, "copied").exists())
            )
        return moves

    def mark_copied(self, move: ArchiveMove) -> None:
        self._past(move.move_id, "copied").write_text("")

    def mark_done(self, move: ArchiveMove) -> None:
        (self._folder / f"{move.move_id}.moving").move_to(
            self._past(move.move_id, "done")
        )

    def _past(self, move_id: str, step: str) -> SharedPath:
        return self._folder / "past" / f"{move_id}.{step}"
