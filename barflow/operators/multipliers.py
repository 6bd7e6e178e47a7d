"""One symbol's backtests under every pair of a target and a stop multiplier, over
every range that starts with its history.

A trade exits at whichever level is touched first, so an entry needs only its first
touch of each target level and of each stop level, not a search for each pair. Where
it exits does not depend on the range it is looked at in either. Entries x settings
are therefore added up in memory, one target multiplier at a time, and never become
rows of a table. A history has one bar per session, so it fits any task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Results(NamedTuple):
    """Figures of the exit ledger by range, target multiplier and stop multiplier."""

    total_return: np.ndarray
    trades: np.ndarray
    wins: np.ndarray


def first_touches(reach: np.ndarray, entries: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Position of the first bar after each entry whose ``reach`` is at least each of
    the entry's ``levels`` (one row per entry), or the number of bars if none is.
    NaN reaches nothing and is not reached.

    That bar is always a record, higher than every bar since the entry. Going back
    in time, the records after a bar are those after the next one that are higher
    than it, so each bar is added and dropped once.
    """
    n = top = len(reach)
    record, at = np.empty(n), np.full(n + 1, n)  # from ``top`` on, in rising order
    found, row = np.full(levels.shape, n), len(entries) - 1
    for i, value in zip(range(n - 1, -1, -1), reach[::-1].tolist(), strict=True):
        if row >= 0 and entries[row] == i:
            found[row] = at[top + np.searchsorted(record[top:], levels[row])]
            row -= 1
        if value == value:
            while top < n and record[top] <= value:
                top += 1
            top -= 1
            record[top], at[top] = value, i
    return found


def backtest_settings(bars: pa.Table, target_mults: np.ndarray, stop_mults: np.ndarray, ends: np.ndarray) -> Results:
    """Backtests of one symbol's ``bars`` (``high, low, close, atr, is_entry``, in order
    of date) over the ranges from the first bar to each position in ``ends`` (rising).
    An entry opens no trade in a range that it ends."""
    high, low, close, atr = (bars[c].to_numpy() for c in ("high", "low", "close", "atr"))
    entries = np.flatnonzero(bars["is_entry"].to_numpy())
    n, stops, ranges = len(close), len(stop_mults), len(ends)
    e = np.where(close[entries] == 0, np.nan, close[entries])[:, None]
    targets = e * (1.0 + target_mults * atr[entries, None] / e)
    losses = e * (1.0 - stop_mults * atr[entries, None] / e)
    target_at, stop_at = first_touches(high, entries, targets), first_touches(-low, entries, -losses)
    target_gain, stop_gain = (targets - e) / e, (losses - e) / e

    order = np.repeat(np.arange(len(entries), dtype=np.int32), stops)
    column = np.tile(np.arange(stops), len(entries))
    opened = np.searchsorted(ends, entries, "right")[order]  # the first range that goes on after the entry
    passed = np.searchsorted(ends, np.arange(n + 1), "right")  # ranges that end by a bar
    found = Results(*np.zeros((3, ranges, len(target_mults), stops)))
    for k in range(len(target_mults)):
        won = (target_at[:, k, None] <= stop_at).ravel()
        exit_at = np.minimum(target_at[:, k, None], stop_at).ravel()
        gain = np.where(won, np.repeat(target_gain[:, k], stops), stop_gain.ravel())

        # Of the trades that exit on one bar the latest entry counts.
        bar, latest = exit_at * stops + column, np.full((n + 1) * stops, -1, np.int32)
        np.maximum.at(latest, bar, order)
        counts = np.flatnonzero((latest[bar] == order) & (exit_at < n))
        place = passed[exit_at[counts]] * stops + column[counts]
        for total, weights in zip(found, (gain[counts], None, won[counts]), strict=True):
            sums = np.bincount(place, weights, (ranges + 1) * stops).reshape(-1, stops)
            total[:, k] = sums[:-1].cumsum(0)

        # On a range's last bar the trades still open compete too, marked at its close.
        last, after = np.full(ranges * stops, -1, np.int32), 0
        lasting = np.flatnonzero(passed[exit_at] > opened)
        while len(lasting):
            np.maximum.at(last, (opened[lasting] + after) * stops + column[lasting], order[lasting])
            after += 1
            lasting = lasting[passed[exit_at[lasting]] > opened[lasting] + after]
        held = np.flatnonzero(last >= 0)
        within, stop, trade = held // stops, held % stops, last[held]
        at = trade * stops + stop
        touched = exit_at[at] == ends[within]
        marked = (close[ends[within]] - e[trade, 0]) / e[trade, 0]
        found.total_return[within, k, stop] += np.nan_to_num(np.where(touched, gain[at], marked))
        found.trades[within, k, stop] += touched
        found.wins[within, k, stop] += touched & won[at]
    return found
