"""Mix sources to target weights by allocating a token budget over a domain/language/source hierarchy."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.llm.columns import (
    unique_column_name,
    long_array,
    seeded_row_hash,
    word_count,
)
from linkwalk.llm.histogram import count_cells, find_target_bins
from linkwalk.runtime.lineage import discard, materialize
from linkwalk.runtime.session import create_local_dataframe

#: Wildcard matching any language or source not listed in the recipe, including null.
OTHER = "*"
_RANDOM_BITS = 47
_MAX_LEAVES = 1 << (63 - _RANDOM_BITS)


@dataclass(frozen=True)
class Domain:
    """A domain's weight and the weights of its languages and sources."""

    weight: float
    languages: Mapping[str, float]
    sources: Mapping[str, float]


@dataclass(frozen=True)
class Leaf:
    """A leaf of the recipe tree: its (domain, language, source) path and the weight at each level."""

    path: tuple[str, ...]
    weights: tuple[float, ...]


@dataclass(frozen=True)
class Mixture:
    """The result of ``mix_sources``.

    Attributes:
        documents: One row per sampled document and epoch, with its ``domain``, ``n_tokens`` and ``epoch``.
        budgets: The ``available`` tokens and allocated ``budget`` per ``domain``, ``lang`` and ``source``.
    """

    documents: DataFrame
    budgets: DataFrame


def mix_sources(
    docs: DataFrame,
    recipe: Mapping[str, Domain],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    token_count: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample documents by ``lang`` and ``source`` so that token counts match the recipe's weights.

    Each leaf is sampled in epochs, each with its own seeded order, up to and including the document
    that reaches the leaf's budget. That cutoff is found with histograms, which avoids sorting a leaf
    or shuffling text, and only one row per recipe leaf is collected to the driver.

    A null or unlisted language or source falls back to ``OTHER``; if the recipe has no such entry,
    the document is dropped. Documents with no tokens use no budget and are selected if they fall within
    the cutoff. Duplicate rows all count toward the budget and are selected together. Text of any length
    is only counted and hashed.

    Args:
        budget_share: Token budget as a multiple of the total tokens covered by the recipe.
        max_epochs: Maximum number of times a document can be sampled.
        token_count: Tokens per document; null or negative counts as 0. Defaults to the word count.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("budget_share must not be negative, and max_epochs at least 1")
    leaves = flatten_recipe(recipe)
    leaf_col = unique_column_name(docs, "leaf")
    hash_col = unique_column_name(docs, "draw")
    n_tokens = (
        word_count()
        if token_count is None
        else F.greatest(token_count.cast("long"), F.lit(0))
    )
    assigned_df = docs.withColumns(
        {
            leaf_col: _leaf_index(recipe),
            hash_col: seeded_row_hash(seed),
            "n_tokens": n_tokens,
        }
    )
    assigned_df = assigned_df.where(F.col(leaf_col).isNotNull())

    weights_df = materialize(
        assigned_df.select(leaf_col, hash_col, F.col("n_tokens").alias("weight"))
    )
    tokens_by_leaf = dict(weights_df.groupBy(leaf_col).sum("weight").collect())
    available = [tokens_by_leaf.get(i, 0) for i in range(len(leaves))]
    budgets = allocate_budget(
        round(budget_share * sum(available)),
        leaves,
        [max_epochs * n for n in available],
    )
    epochs, remainders = zip(
        *(divmod(b, max(n, 1)) for b, n in zip(budgets, available, strict=True))
    )

    full_epochs = long_array(epochs)[F.col(leaf_col)]
    partial_epoch_hash = F.shiftrightunsigned(
        F.xxhash64(hash_col, full_epochs), 64 - _RANDOM_BITS
    )
    sample_key = (
        F.shiftleft(F.col(leaf_col).cast("long"), _RANDOM_BITS) + partial_epoch_hash
    )
    cutoffs = _find_partial_epoch_cutoffs(
        weights_df.withColumn("key", sample_key), available, remainders
    )
    discard(weights_df)

    n_copies = (
        full_epochs + (sample_key <= long_array(cutoffs)[F.col(leaf_col)]).cast("long")
    ).cast("int")
    sampled_df = (
        assigned_df.where(n_copies > 0)
        .withColumn("domain", _domain_name(recipe))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_copies - 1)))
        .drop(leaf_col, hash_col)
    )
    budget_rows = [
        (*leaf.path, n, b)
        for leaf, n, b in zip(leaves, available, budgets, strict=True)
    ]
    schema = (
        "domain string, lang string, source string, available bigint, budget bigint"
    )
    return Mixture(
        sampled_df, create_local_dataframe(docs.sparkSession, budget_rows, schema)
    )


def flatten_recipe(recipe: Mapping[str, Domain]) -> list[Leaf]:
    """Validate a recipe and return its leaves in depth-first order."""
    leaves = [
        Leaf((name, language, source), (domain.weight, language_weight, source_weight))
        for name, domain in recipe.items()
        for language, language_weight in domain.languages.items()
        for source, source_weight in domain.sources.items()
    ]
    sources = [source for domain in recipe.values() for source in domain.sources]
    if len(set(sources)) < len(sources):
        raise ValueError("a source may belong to only one domain")
    if not 0 < len(leaves) <= _MAX_LEAVES:
        raise ValueError(f"a recipe needs between 1 and {_MAX_LEAVES} leaves")
    if not all(0 <= weight < math.inf for leaf in leaves for weight in leaf.weights):
        raise ValueError("weights must be finite and not negative")
    return leaves


def allocate_budget(
    budget: int, leaves: Sequence[Leaf], capacities: Sequence[int], level: int = 0
) -> list[int]:
    """Allocate a budget across leaves, given in depth-first order, without exceeding any capacity.

    Each branch gets its weighted share, capped at the total capacity of its leaves. A leaf's shortfall is
    redistributed to its siblings first, and reaches an ancestor's siblings only once those are at capacity.
    """
    usable_capacities = [
        capacity if all(leaf.weights) else 0
        for leaf, capacity in zip(leaves, capacities, strict=True)
    ]
    if level == len(leaves[0].path):
        return [min(budget, usable_capacities[0])]
    branches = []
    for _, indices in groupby(range(len(leaves)), key=lambda i: leaves[i].path[level]):
        first, *rest = indices
        span = slice(first, first + 1 + len(rest))
        if capacity := sum(usable_capacities[span]):
            branches.append(
                (capacity, Fraction(str(leaves[first].weights[level])), span)
            )

    allocations = [0] * len(leaves)
    remaining_weight = sum(weight for _, weight, _ in branches)
    for capacity, weight, span in sorted(
        branches, key=lambda branch: branch[0] / branch[1]
    ):
        branch_budget = min(capacity, math.ceil(budget * weight / remaining_weight))
        allocations[span] = allocate_budget(
            branch_budget, leaves[span], usable_capacities[span], level + 1
        )
        budget -= branch_budget
        remaining_weight -= weight
    return allocations


def _find_partial_epoch_cutoffs(
    weights_df: DataFrame, available: Sequence[int], remainders: Sequence[int]
) -> list[int]:
    """Return the key of the last document in each leaf's partial epoch, or -1 if it has no partial epoch."""
    offsets = [0, *accumulate(available)]
    targets = {
        leaf: offsets[leaf] + remainder - 1
        for leaf, remainder in enumerate(remainders)
        if remainder
    }
    bins = (
        find_target_bins(weights_df, *count_cells(weights_df), list(targets.values()))
        if targets
        else []
    )
    cutoffs = {
        leaf: target_bin.high for leaf, target_bin in zip(targets, bins, strict=True)
    }
    return [cutoffs.get(leaf, -1) for leaf in range(len(remainders))]


def _look_up(key_col: str, mapping: Mapping[str, object]) -> Column:
    lookup_map = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.coalesce(
        F.try_element_at(lookup_map, F.col(key_col).cast("string")),
        F.lit(mapping.get(OTHER)),
    )


def _domain_name(recipe: Mapping[str, Domain]) -> Column:
    return _look_up(
        "source",
        {source: name for name, domain in recipe.items() for source in domain.sources},
    )


def _leaf_index(recipe: Mapping[str, Domain]) -> Column:
    cases, offset = [], 0
    for name, domain in recipe.items():
        if domain.languages and domain.sources:
            n_sources = len(domain.sources)
            lang_offset = _look_up(
                "lang",
                {
                    lang: offset + i * n_sources
                    for i, lang in enumerate(domain.languages)
                },
            )
            source_index = _look_up(
                "source", {source: i for i, source in enumerate(domain.sources)}
            )
            cases.append(
                F.when(_domain_name(recipe) == name, lang_offset + source_index)
            )
            offset += n_sources * len(domain.languages)
    return F.coalesce(*cases)
