"""Dense block accumulation of the sparse product ``S = R x C`` inside tasks.

Spark does the distribution: preferences are routed to a *user partition* ``p``,
each partition receives copies of the matrix rows its users need, and the
candidate items are cut into *column blocks* ``jc``.  Every ``(p, jc)`` cell of
that grid is one task, bounded in memory and work by the grid size.  Inside a
task, numpy accumulates the scores of a chunk of users in a dense array and keeps
either every non-zero score or each user's top k of the block.  The longest matrix
rows are laid out densely, so a user's share of them is one vector product; the
partial products of all others are summed with one ``bincount``.  The global top k is the top k of the per-block top k, so Spark only
merges small results; users split over several partitions (hot users) have
their partial sums merged by a Spark aggregation.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial as partial_call

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# The kernel runs in Python workers; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUT_SCHEMA = "user_id bigint, item_id bigint, score double, partial boolean"
BETTER_SCHEMA = "user_id bigint, better bigint, better_unrated bigint"
# Dense cells and partial products handled per chunk of users.
CHUNK_CELLS = 16_000_000
CHUNK_PRODUCTS = 8_000_000
# Matrix rows that fill a sixteenth of the block's columns are stored densely, up to so many cells.
DENSE_FILL = 16
DENSE_CELLS = 16_000_000


def _empty() -> pd.DataFrame:
    return pd.DataFrame({"user_id": pd.Series(dtype="int64"), "item_id": pd.Series(dtype="int64"),
                         "score": pd.Series(dtype="float64"), "partial": pd.Series(dtype="bool")})


def _top_per_row(acc: np.ndarray, k: int, valid: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, col) of each row's k largest ``valid`` (by default non-zero) values, ties to the lower column."""
    valid = acc != 0 if valid is None else valid
    work = np.where(valid, acc, -np.inf)
    kk = min(k, work.shape[1])
    kth = -np.partition(-work, kk - 1, axis=1)[:, kk - 1]
    above = work > kth[:, None]
    equal = (work == kth[:, None]) & valid
    room = kk - above.sum(axis=1)
    keep = above | (equal & (np.cumsum(equal, axis=1) <= room[:, None]))
    return np.nonzero(keep & valid)


def _dense_rows(owner: np.ndarray, columns: np.ndarray, counts: np.ndarray, lengths: np.ndarray, n_cols: int):
    """The longest matrix rows as a dense array, and each item's row in it (-1: not among them)."""
    longest = np.argsort(-lengths, kind="stable")[:max(1, DENSE_CELLS // n_cols)]
    longest = longest[lengths[longest] * DENSE_FILL >= n_cols]
    row = np.full(len(lengths), -1)
    row[longest] = np.arange(len(longest))
    cell = row[owner]
    held = cell >= 0
    dense = np.bincount(cell[held] * n_cols + columns[held], weights=counts[held], minlength=len(longest) * n_cols)
    return dense.reshape(len(longest), n_cols), row


def _add_dense(acc: np.ndarray, dense: np.ndarray, user: np.ndarray, row: np.ndarray, rating: np.ndarray) -> None:
    """Adds ``rating * dense[row]`` to the scores of each preference's user (ascending)."""
    bounds = np.searchsorted(user, np.arange(len(acc) + 1))
    step = max(1, CHUNK_PRODUCTS // dense.shape[1])
    for u in np.flatnonzero(np.diff(bounds)):
        for at in range(bounds[u], bounds[u + 1], step):
            part = slice(at, min(at + step, bounds[u + 1]))
            acc[u] += rating[part] @ dense[row[part]]


@dataclass
class Chunk:
    """Scores of some users for the candidate items of one grid cell."""

    users: np.ndarray
    items: np.ndarray
    #: One row per user, one column per item; 0 where there is no score.
    scores: np.ndarray
    #: Users whose preferences are spread over several cells, so that these are partial sums.
    partial: np.ndarray
    #: The (row, column) places of the items that each user already prefers.
    own: Callable[[], tuple[np.ndarray, np.ndarray]]


def _own_places(users, cols, all_users, all_items) -> tuple[np.ndarray, np.ndarray]:
    u = np.minimum(np.searchsorted(users, all_users), len(users) - 1)
    c = np.minimum(np.searchsorted(cols, all_items), len(cols) - 1)
    hit = (users[u] == all_users) & (cols[c] == all_items)
    return u[hit], c[hit]


def chunks(prefs: pd.DataFrame, rows: pd.DataFrame) -> Iterator[Chunk]:
    """Scores of one grid cell, a bounded number of users at a time.

    ``prefs``: user_id, item_id, rating, splits.  ``rows``: item_id,
    other_item_id, count - the matrix cells of this column block for the items
    these users rated.
    """
    if prefs.empty or rows.empty:
        return
    rows = rows.sort_values("item_id", kind="stable")
    row_items = rows["item_id"].to_numpy()
    items, starts = np.unique(row_items, return_index=True)
    lengths = np.diff(starts, append=len(row_items))
    cols, col_index = np.unique(rows["other_item_id"].to_numpy(), return_inverse=True)
    counts = rows["count"].to_numpy().astype("float64")
    n_cols = len(cols)
    dense, dense_row = _dense_rows(np.repeat(np.arange(len(items)), lengths), col_index, counts, lengths, n_cols)

    all_users, all_items = prefs["user_id"].to_numpy(), prefs["item_id"].to_numpy()
    pos = np.minimum(np.searchsorted(items, all_items), len(items) - 1)
    found = items[pos] == all_items
    if not found.any():
        return
    users, user_index = np.unique(all_users[found], return_inverse=True)
    order = np.argsort(user_index, kind="stable")
    user_index, pos = user_index[order], pos[found][order]
    in_dense = dense_row[pos]
    row_start, row_len = starts[pos], np.where(in_dense < 0, lengths[pos], 0)
    rating = prefs["rating"].to_numpy()[found][order]
    partial = np.zeros(len(users), dtype=bool)
    partial[user_index[prefs["splits"].to_numpy()[found][order] > 1]] = True

    products_per_user = np.bincount(user_index, weights=row_len, minlength=len(users))
    first = 0
    while first < len(users):
        last, budget = first, 0.0
        while last < len(users) and (last == first or (
                (last - first + 1) * n_cols <= CHUNK_CELLS and budget + products_per_user[last] <= CHUNK_PRODUCTS)):
            budget += products_per_user[last]
            last += 1
        lo, hi = np.searchsorted(user_index, [first, last])
        lens = row_len[lo:hi]
        total = int(lens.sum())
        offsets = np.repeat(row_start[lo:hi] - np.cumsum(lens) + lens, lens) + np.arange(total)
        local_user = np.repeat(user_index[lo:hi] - first, lens)
        weights = counts[offsets] * np.repeat(rating[lo:hi], lens)
        n_users = last - first
        acc = np.bincount(local_user * n_cols + col_index[offsets], weights=weights,
                          minlength=n_users * n_cols).astype("float64", copy=False).reshape(n_users, n_cols)
        long = lo + np.flatnonzero(in_dense[lo:hi] >= 0)
        _add_dense(acc, dense, user_index[long] - first, in_dense[long], rating[long])
        yield Chunk(users[first:last], cols, acc, partial[first:last],
                    partial_call(_own_places, users[first:last], cols, all_users, all_items))
        first = last


def block_scores(prefs: pd.DataFrame, rows: pd.DataFrame, k: int | None, exclude_rated: bool = False,
                 decimals: int | None = None) -> pd.DataFrame:
    """Scores of one grid cell as rows.

    With ``k`` only each whole user's k best are kept, ranked by the score rounded to ``decimals`` if
    given; with ``exclude_rated`` a user's own items are not candidates.  Users split over several
    partitions keep all their partial sums, and the caller does the same after merging them.
    """
    out = [_empty()]
    for chunk in chunks(prefs, rows):
        acc, whole = chunk.scores, ~chunk.partial
        if decimals is not None:
            acc[whole] = np.round(acc[whole], decimals)
        if exclude_rated:
            r, c = chunk.own()
            acc[r[whole[r]], c[whole[r]]] = 0
        if k is None:
            r, c = np.nonzero(acc)
        else:
            r1, c1 = _top_per_row(acc[whole], k) if whole.any() else (np.array([], int), np.array([], int))
            r2, c2 = np.nonzero(acc[~whole])
            r = np.concatenate([np.flatnonzero(whole)[r1], np.flatnonzero(~whole)[r2]])
            c = np.concatenate([c1, c2])
        out.append(pd.DataFrame({"user_id": chunk.users[r], "item_id": chunk.items[c], "score": acc[r, c],
                                 "partial": chunk.partial[r]}))
    return pd.concat(out[1:] or out, ignore_index=True)


def packed_scores(prefs: pd.DataFrame, rows: pd.DataFrame, k: int, exclude_rated: bool) -> pd.DataFrame:
    """:func:`block_scores` of some users from whole matrix rows, each given as one list of columns and one of counts."""
    cells = pd.DataFrame(columns=["item_id", "other_item_id", "count"])
    if len(rows):
        lengths = rows["others"].map(len).to_numpy()
        cells = pd.DataFrame({"item_id": np.repeat(rows["item_id"].to_numpy(), lengths),
                              "other_item_id": np.concatenate(rows["others"].to_numpy()),
                              "count": np.concatenate(rows["counts"].to_numpy())})
    return block_scores(prefs.assign(splits=1), cells, k, exclude_rated)


def better_items(prefs: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """How many candidates of one grid cell each user would see before a given item.

    ``prefs`` also has ``target_item`` and ``target_score``, the same in all rows of a user.  An item comes
    before the target if its score is higher, or equal and its id lower.  ``better`` counts all such
    items, ``better_unrated`` those that the user does not prefer yet.
    """
    targets = prefs.drop_duplicates("user_id").sort_values("user_id")
    out = [pd.DataFrame({c: pd.Series(dtype="int64") for c in ("user_id", "better", "better_unrated")})]
    for chunk in chunks(prefs, rows):
        at = np.searchsorted(targets["user_id"].to_numpy(), chunk.users)
        item, score = (targets[c].to_numpy()[at][:, None] for c in ("target_item", "target_score"))
        before = (chunk.scores > score) | ((chunk.scores == score) & (chunk.items < item))
        before &= (chunk.scores != 0) & (chunk.items != item)
        better = before.sum(axis=1)
        r, c = chunk.own()
        own = np.bincount(r, weights=before[r, c], minlength=len(chunk.users)).astype("int64")
        out.append(pd.DataFrame({"user_id": chunk.users, "better": better, "better_unrated": better - own}))
    return pd.concat(out[1:] or out, ignore_index=True)


def best_by_factors(prefs: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each user's k best candidates of one grid cell, by the product of the user's and the item's factors.

    Candidates have a non-zero score and are not among the user's own items.  Both sides also hold rows with
    ``factors``, one per user and one per item; all others have none.
    """
    of_user, of_item = prefs["factors"].notna(), rows["factors"].notna()
    users, items = prefs[of_user].sort_values("user_id"), rows[of_item].sort_values("other_item_id")
    out = [pd.DataFrame({"user_id": pd.Series(dtype="int64"), "item_id": pd.Series(dtype="int64")})]
    for chunk in chunks(prefs[~of_user], rows[~of_item]):
        candidate = chunk.scores != 0
        candidate[chunk.own()] = False
        u, i = (np.stack(side["factors"].to_numpy()[np.searchsorted(side[key].to_numpy(), ids)]).astype("float64")
                for side, key, ids in ((users, "user_id", chunk.users), (items, "other_item_id", chunk.items)))
        # rounded, so that items with equal factors tie
        r, c = _top_per_row((u @ i.T).astype("float32"), k, candidate)
        out.append(pd.DataFrame({"user_id": chunk.users[r], "item_id": chunk.items[c]}))
    return pd.concat(out[1:] or out, ignore_index=True)


def kernel(function: Callable[..., pd.DataFrame], *options):
    """A cogrouped-pandas function for ``applyInPandas`` (keys are ignored)."""
    def run(prefs: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return function(prefs, rows, *options)
    return run
