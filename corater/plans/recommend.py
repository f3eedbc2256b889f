"""The two end-to-end recommenders, independent of where ratings come from.

* :func:`recommend` - each user's top-k items by co-occurrence-weighted rating:
  latest ratings -> non-zero preferences -> co-occurrence -> sparse product ->
  top-k, of a large matrix only the columns that can matter.  Already-rated items stay candidates unless ``exclude_rated``.
* :func:`rank_rated_items` - each user's top-k *own* items, weighted by how
  widely each co-occurs over raw rows (repeats and zeros count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from corater.operators.best_items import best_items
from corater.operators.cooccurrence import cooccurrence
from corater.operators.ranking import top_k
from corater.operators.scoring import score_rated_items
from corater.session import work_folder
from corater.sources.files import cut_lineage, write_rows


def stored_prefs(prefs: DataFrame) -> DataFrame:
    """Preferences as compressed columns, for jobs that read them many times."""
    return write_rows(prefs.select("user_id", "item_id", "rating"), work_folder(prefs.sparkSession, "preferences", fresh=True))


def prepared_matrix(prefs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored preferences and their co-occurrence cells.

    Both are read several times (sizing the skew splits, then the joins), so
    each is computed once and read back from the checkpoint folder.  The matrix is by far the larger
    one: it is kept as compressed columns, and each pair of items in one order only.
    """
    prefs = cut_lineage(prefs.select("user_id", "item_id", "rating"))
    return prefs, cooccurrence(prefs, store=True)


def recommend(prefs: DataFrame, k: int = 2, exclude_rated: bool = False) -> DataFrame:
    """``user_id, rank, item_id, score``: top-k of ``S(u,j) = sum_i r(u,i) C(i,j)``, S != 0.

    ``prefs`` holds non-zero current ratings, one per user and item.
    """
    return best_items(stored_prefs(prefs), k, exclude_rated)


def rank_rated_items(ratings: DataFrame, k: int = 2) -> DataFrame:
    """``user_id, rank, item_id, score``: top-k of a user's own items by ``t(u,i) * sum_j B(i,j)``."""
    return top_k(score_rated_items(ratings), k)
