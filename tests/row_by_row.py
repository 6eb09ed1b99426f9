"""Row-by-row reference implementation of the warehouse, used to verify the set-based loads."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date

from starloom.schema import DIMENSIONS, FACT, GRAIN, STAR


def typed(values: tuple) -> dict | None:
    """Parse six raw values into dimension columns and a flag, or return None if malformed."""
    date_text, place, platform, device, system, flag = values
    date_parts = dict.fromkeys(("dia", "mes", "anio", "trimestre"))
    if date_text is not None:
        day = parse_day(date_text)
        if day is None:
            return None
        date_parts = dict(
            zip(date_parts, (day.day, day.month, day.year, (day.month + 2) // 3))
        )
    place_parts = [] if place is None else place.split(", ")
    city, province, *extra = place_parts + [None] * (2 - len(place_parts))
    if extra or any(
        len(name or "") > 255 for name in (city, province, platform, device, system)
    ):
        return None
    return {
        **date_parts,
        "ciudad": city,
        "provincia": province,
        "nombre_plataforma": platform,
        "conexion": None if flag is None else str(flag),
        "tipo_dispositivo": device,
        "sistema_operativo": system,
        "flag": flag,
    }


def parse_day(text: str) -> date | None:
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def split_line(line: str) -> list[str] | None:
    """Parse a CSV line into fields character by character, or return None if malformed."""
    fields, state = [""], "start"
    for char in line:
        if char in "\r\n" or (state == "closed" and char not in '",'):
            return None
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        else:
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


class RowByRowWarehouse:
    """In-memory star schema that stores each of its five tables as a list of dicts.

    New surrogate keys start well above all existing ones.
    """

    FIRST_NEW_ID = 2**60

    def __init__(self, tables: Mapping[str, list[tuple]]) -> None:
        self.tables = {
            table.name: [dict(zip(table.columns, row)) for row in tables[table.name]]
            for table in STAR
        }
        self._next_id = self.FIRST_NEW_ID

    def load(
        self, batch: Iterable[tuple], add: bool, keep_failure_only: bool = False
    ) -> None:
        rows = [row for row in map(typed, batch) if row]
        for row in rows:
            for dimension in DIMENSIONS:
                has_complete_key = all(
                    row[name] is not None for name in dimension.natural_key
                )
                if has_complete_key and not self._matching(
                    dimension, dimension.natural_key, row
                ):
                    self._insert(dimension, [row[name] for name in dimension.values])

        counts = defaultdict(lambda: [0, 0])
        for row in rows:
            if row["flag"] in (0, 1) and all(row[name] is not None for name in GRAIN):
                counts[self._fact_key(row)][1 - row["flag"]] += 1

        for key, measures in counts.items():
            existing_facts = self._matching(
                FACT, FACT.natural_key, dict(zip(FACT.natural_key, key))
            )
            should_write = measures[0] > 0 or keep_failure_only
            if should_write and not existing_facts:
                self._insert(FACT, [*key, *measures])
            for fact in existing_facts:
                for name, count in zip(FACT.columns[-2:], measures):
                    if add and fact[name] is not None:
                        fact[name] += count
                    elif not add and should_write:
                        fact[name] = count

    def members(self, dimension) -> list[tuple]:
        """Return a dimension's attribute values, ordered by surrogate key."""
        return [
            row[1:]
            for row in sorted(tuple(r.values()) for r in self.tables[dimension.name])
        ]

    def facts_by_name(self) -> list[tuple]:
        result = []
        for fact in self.tables[FACT.name]:
            attributes = {}
            for dimension in DIMENSIONS:
                for member in self._matching(dimension, [dimension.primary_key], fact):
                    attributes.update(member)
            fact_id, *_, successes, failures = fact.values()
            existing_id = fact_id if fact_id < self.FIRST_NEW_ID else None
            result.append(
                (existing_id, *map(attributes.get, GRAIN), successes, failures)
            )
        return result

    def _fact_key(self, row: dict) -> tuple:
        return tuple(
            min(
                member[dim.primary_key]
                for member in self._matching(dim, dim.grain_columns, row)
            )
            for dim in DIMENSIONS
        )

    def _matching(self, table, columns, lookup_row: dict) -> list[dict]:
        return [
            row
            for row in self.tables[table.name]
            if all(row[c] == lookup_row[c] for c in columns)
        ]

    def _insert(self, table, values: list) -> None:
        self.tables[table.name].append(
            dict(zip(table.columns, [self._next_id, *values]))
        )
        self._next_id += 1
