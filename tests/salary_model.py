"""A plain-Python model of the salary merge rules, used as the tests' reference."""

from __future__ import annotations

from collections import Counter, defaultdict

COLS = ["player_name", "salary", "season_start", "season_end", "team", "team_full_name"]


def key(row):
    return (row[0], row[3], row[4])


def merge(table: list[tuple], batch: list[tuple]):
    """Apply one batch; returns (table, inserted, updated, quarantined)."""
    copies = Counter(key(r) for r in batch if r[4] is not None)
    existing = defaultdict(list)
    for i, r in enumerate(table):
        if r[4] is not None:
            existing[key(r)].append(i)
    table = list(table)
    inserted = updated = quarantined = 0
    for r in batch:
        k = key(r)
        if r[4] is None or k not in existing:
            table.append(r)
            inserted += 1
        elif copies[k] > 1:
            quarantined += 1
        else:
            for i in existing[k]:
                old = table[i]
                table[i] = (old[0], r[1], r[2], old[3], old[4], r[5])
                updated += 1
    return table, inserted, updated, quarantined


def load(rows_with_workbook: list[tuple]):
    """Apply batches per (workbook, season_end) in order; returns the states after each batch and stats."""
    batches = defaultdict(list)
    for r in rows_with_workbook:
        batches[(r[6], r[3])].append(tuple(r[:6]))
    table: list[tuple] = []
    states, stats = [], []
    for label in sorted(batches):
        table, ins, upd, held = merge(table, batches[label])
        states.append(list(table))
        stats.append((label, len(batches[label]), ins, upd, held, len(table)))
    return states, stats
