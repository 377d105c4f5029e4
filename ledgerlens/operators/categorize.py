"""Categorization of descriptions: first-match rules, scored rules, prototype
similarity, their ensemble and the ledger's final category.

All rules compile to native column expressions from the rule tables, so the
work runs inside whole-stage code generation, row by row, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.keywords import keyword_counts
from ledgerlens.functions.rules import CATEGORY_PROTOTYPES, TAXONOMY
from ledgerlens.functions.text import is_valid_text, normalized_text
from ledgerlens.operators.parallel import spread

Taxonomy = Sequence[tuple[str, Sequence[str]]]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_match_category(desc: Column | str, taxonomy: Taxonomy = TAXONOMY,
                         default: str = "other", lowered: bool = False) -> Column:
    """First category in order with a keyword inside the lower-cased raw text
    (``lowered``: the column is already lower-cased)."""
    low = _c(desc) if lowered else F.lower(_c(desc))
    expr = None
    for cat, keywords in taxonomy:
        hit = F.lit(False)
        for kw in keywords:
            hit = hit | F.coalesce(low.contains(kw), F.lit(False))
        expr = F.when(hit, F.lit(cat)) if expr is None else expr.when(hit, F.lit(cat))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def _best(candidates: list[Column], default: str, default_confidence: float,
          floor: float = 0.0) -> Column:
    """struct(category, confidence) of the candidate struct(s, c) with the greatest
    s above ``floor``; the earlier candidate wins a tie; none above gives the default.

    The best score is a numeric ``greatest``; the category is the first candidate
    equal to it. Candidates should be built from column references.
    """
    scores = [x["s"] for x in candidates]
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    cat = None
    for x in candidates:
        cat = F.when(x["s"] == top, x["c"]) if cat is None else cat.when(x["s"] == top, x["c"])
    return F.when(top > floor, F.struct(cat.alias("category"), top.alias("confidence"))) \
        .otherwise(F.struct(F.lit(default).alias("category"),
                            F.lit(default_confidence).alias("confidence")))


def keyword_scores(normalized: Column | str, taxonomy: Taxonomy = TAXONOMY) -> list[Column]:
    """Per category, the share of its keywords found in the normalized text."""
    text = _c(normalized)
    out = []
    for _, keywords in taxonomy:
        hits = sum((F.when(text.contains(kw), 1).otherwise(0) for kw in keywords), F.lit(0))
        out.append(hits.cast("double") / float(len(keywords)))
    return out


def scored_category(normalized: Column | str, taxonomy: Taxonomy = TAXONOMY,
                    default: str = "other", default_confidence: float = 0.1) -> Column:
    """struct(category, confidence): share of each category's keywords found in the
    normalized text; the best share wins, the earlier category on a tie.
    For large inputs prefer ``add_scored_category``, which stages the scores."""
    scores = keyword_scores(normalized, taxonomy)
    return _best([F.struct(sc.alias("s"), F.lit(cat).alias("c"))
                  for sc, (cat, _) in zip(scores, taxonomy)], default, default_confidence)


def text_tokens(normalized: Column | str) -> Column:
    """Distinct non-empty tokens of a normalized text."""
    return F.array_distinct(F.filter(F.split(_c(normalized), " "), lambda t: t != ""))


def prototype_category(tokens: Column | str,
                       prototypes: Sequence[tuple[str, str]] = CATEGORY_PROTOTYPES,
                       default: str = "other", default_confidence: float = 0.1) -> Column:
    """struct(category, confidence) of the prototype sentence most similar to the
    text. Texts and prototypes are embedded as binary bags of words, so the cosine
    is |A n B| / sqrt(|A| |B|) over distinct tokens (``text_tokens``). Without any
    shared token the result is the default."""
    tokens = _c(tokens)
    n = F.size(tokens)
    sims = []
    for cat, sentence in prototypes:
        proto = sorted(set(sentence.lower().split()))
        shared = F.size(F.array_intersect(tokens, F.array(*[F.lit(w) for w in proto])))
        cos = F.when(n > 0, shared.cast("double") / F.sqrt(n.cast("double") * len(proto))) \
            .otherwise(F.lit(0.0))
        sims.append(F.struct(cos.alias("s"), F.lit(cat).alias("c")))
    return _best(sims, default, default_confidence)


def vector_prototype_category(vec: Column | str, prototypes: Sequence[tuple[str, Sequence[float]]],
                              default: str = "other", default_confidence: float = 0.1) -> Column:
    """struct(category, confidence) of the most cosine-similar prototype vector, for
    descriptions that already carry an embedding column (array<float>). Vectors of
    another length, of zero norm or with missing entries give the default.

    A batch of vectors is compared with all prototypes by one matrix product per length.
    """
    names = np.array([name for name, _ in prototypes], dtype=object)
    places: dict[int, list[int]] = {}
    for i, (_, values) in enumerate(prototypes):
        if any(values):
            places.setdefault(len(values), []).append(i)
    units = {}
    for size, chosen in places.items():
        matrix = np.array([prototypes[i][1] for i in chosen], dtype=float)
        units[size] = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    @F.pandas_udf("category string, confidence double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        category = np.full(len(vectors), default, dtype=object)
        confidence = np.full(len(vectors), default_confidence)
        sizes = np.array([-1 if v is None else len(v) for v in vectors])
        for size, chosen in places.items():
            rows = np.flatnonzero(sizes == size)
            if not rows.size:
                continue
            x = np.stack(vectors.to_numpy()[rows]).astype(float)
            norm = np.sqrt((x * x).sum(axis=1))
            usable = norm > 0
            rows, cosines = rows[usable], (x[usable] / norm[usable, None]) @ units[size].T
            best = cosines.argmax(axis=1)
            category[rows] = names[chosen][best]
            confidence[rows] = cosines[np.arange(len(rows)), best]
        return pd.DataFrame({"category": category, "confidence": confidence})

    return nearest(_c(vec))


def ensemble_category(rule: Column | str, embedding: Column | None = None,
                      agree_threshold: float = 0.5, rule_weight: float = 0.4) -> Column:
    """struct(category, confidence) combining a rule and an embedding result.

    Agreeing results both above ``agree_threshold`` blend their confidences;
    otherwise the more confident wins and the embedding wins a tie. Without an
    embedding model the embedding result is ('other', 0.1). ``rule`` and
    ``embedding`` should name columns.
    """
    r = _c(rule)
    e = embedding if embedding is not None else \
        F.struct(F.lit("other").alias("category"), F.lit(0.1).alias("confidence"))
    rc, ec = r["confidence"], e["confidence"]
    agree = (r["category"] == e["category"]) & (rc > agree_threshold) & (ec > agree_threshold)
    blended = F.struct(r["category"].alias("category"),
                       (rc * rule_weight + ec * (1 - rule_weight)).alias("confidence"))
    pick_rule = F.struct(r["category"].alias("category"), rc.alias("confidence"))
    pick_emb = F.struct(e["category"].alias("category"), ec.alias("confidence"))
    return F.when(agree, blended).when(rc > ec, pick_rule).otherwise(pick_emb)


def _first_found(counts: str, taxonomy: Taxonomy) -> Column:
    """The first category in order of which ``counts`` has a keyword, else 'other'."""
    first = F.lit("other")
    for i, (cat, _) in reversed(list(enumerate(taxonomy))):
        first = F.when(F.get(counts, F.lit(i)) > 0, F.lit(cat)).otherwise(first)
    return first


def with_categories(df: DataFrame, desc: str = "description", taxonomy: Taxonomy = TAXONOMY,
                    embedding: Column | None = None, threshold: float = 0.3,
                    prefix: str = "") -> DataFrame:
    """Add, in stages so each step is computed once per row:

    * ``{prefix}rule``: the scored rule result struct(category, confidence)
    * ``{prefix}ensemble``: the ensemble result struct(category, confidence)
    * ``{prefix}smart``: the ensemble result, or ('other', 0) for invalid text
    * ``{prefix}ledger_category``: ensemble category when its confidence exceeds
      ``threshold``, else the first-match rule

    Keyword occurrences in the raw and the normalized text are found in one pass
    each (``functions.keywords``); scores and choices are Spark expressions.
    """
    hits = keyword_counts([keywords for _, keywords in taxonomy])
    raw, norm = f"{prefix}__raw_hits", f"{prefix}__norm_hits"
    staged = spread(df).withColumns({raw: hits(F.lower(F.col(desc))), norm: hits(normalized_text(desc))})
    score_cols = {f"{prefix}__s{i}": F.get(norm, F.lit(i)).cast("double") / float(len(kws))
                  for i, (_, kws) in enumerate(taxonomy)}
    staged = staged.withColumns(score_cols)
    rule = _best([F.struct(F.col(n).alias("s"), F.lit(cat).alias("c"))
                  for n, (cat, _) in zip(score_cols, taxonomy)], "other", 0.1)
    staged = staged.withColumns({f"{prefix}rule": rule, f"{prefix}__first": _first_found(raw, taxonomy)})
    staged = staged.withColumn(f"{prefix}ensemble", ensemble_category(f"{prefix}rule", embedding))
    ens = F.col(f"{prefix}ensemble")
    return staged.withColumns({
        f"{prefix}smart": F.when(is_valid_text(desc), ens).otherwise(
            F.struct(F.lit("other").alias("category"), F.lit(0.0).alias("confidence"))),
        f"{prefix}ledger_category": F.when(ens["confidence"] > threshold, ens["category"])
        .otherwise(F.col(f"{prefix}__first")),
    }).drop(raw, norm, f"{prefix}__first", *score_cols)


def with_first_match(df: DataFrame, desc: str = "description", taxonomy: Taxonomy = TAXONOMY,
                     out: str = "category") -> DataFrame:
    """Add ``out`` = first category in order with a keyword in the lower-cased text."""
    counts = keyword_counts([keywords for _, keywords in taxonomy])
    staged = df.withColumn("__raw_hits", counts(F.lower(F.col(desc))))
    return staged.withColumn(out, _first_found("__raw_hits", taxonomy)).drop("__raw_hits")


def categorize_ensemble(df: DataFrame, desc: str = "description",
                        embedding: Column | None = None) -> DataFrame:
    """Adds category, confidence, rule_category and rule_confidence."""
    staged = with_categories(df, desc, embedding=embedding, prefix="__c")
    return staged.withColumns({
        "category": F.col("__censemble.category"), "confidence": F.col("__censemble.confidence"),
        "rule_category": F.col("__crule.category"), "rule_confidence": F.col("__crule.confidence"),
    }).drop("__crule", "__censemble", "__csmart", "__cledger_category")
