"""Rule expressions: ordered CASE, recoding, bands and keyword classifiers.

Rules come from configuration and become one generated `CASE WHEN` chain, so
Catalyst evaluates them in generated code with no Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def first_match(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """Value of the first rule whose condition is true; NULL conditions are not true."""
    if not rules:
        return F.lit(default)
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def recode(col, mapping: dict, default=None) -> Column:
    """Look a code up in a literal map; unmapped or NULL codes give the default."""
    if not mapping:
        return F.lit(default)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), _c(col))
    if default is None:
        return looked
    return F.coalesce(looked, default if isinstance(default, Column) else F.lit(default))


def band(col, edges: Sequence[float], labels: Sequence[str], closed: str = "left", null_label=None) -> Column:
    """Label a number by the band it falls into.

    With len(labels) == len(edges) - 1 every band is bounded; with
    len(edges) the last band is open above; with len(edges) + 1 there is also
    an open band below the first edge. closed='left' means [lo, hi); 'right'
    means (lo, hi]. NULL and out-of-range values get null_label.
    """
    c = _c(col)
    edges = list(edges)
    labels = list(labels)
    if len(labels) not in (len(edges) - 1, len(edges), len(edges) + 1):
        raise ValueError("labels must number len(edges) - 1, len(edges) or len(edges) + 1")
    open_below = len(labels) == len(edges) + 1
    open_above = len(labels) >= len(edges)
    rules = []
    inner = labels
    if open_below:
        rules.append((c < edges[0] if closed == "left" else c <= edges[0], labels[0]))
        inner = inner[1:]
    if open_above:
        top = inner[-1]
        inner = inner[:-1]
    for i, lab in enumerate(inner):
        lo, hi = edges[i], edges[i + 1]
        cond = (c >= lo) & (c < hi) if closed == "left" else (c > lo) & (c <= hi)
        rules.append((cond, lab))
    if open_above:
        rules.append((c >= edges[-1] if closed == "left" else c > edges[-1], top))
    return first_match(rules, null_label)


def band_labels(edges: Sequence[float], below: str | None = None, above: str | None = None) -> list[str]:
    """Labels '[lo,hi)' for each pair of edges, with optional open-end labels."""
    def fmt(x):
        return str(int(x)) if float(x).is_integer() else str(x)

    labels = [f"[{fmt(a)},{fmt(b)})" for a, b in zip(edges[:-1], edges[1:])]
    if below is not None:
        labels = [below] + labels
    if above is not None:
        labels = labels + [above]
    return labels


def classify_keywords(col, rules: Iterable[tuple[str, Sequence[str]]], default: str = "OTHER", empty: str = "") -> Column:
    """First category having a phrase inside the lower-cased text.

    NULL or empty text gives `empty`; text matching no rule gives `default`.
    """
    low = F.lower(_c(col))
    cases = [(F.coalesce(low, F.lit("")) == "", empty)]
    for label, phrases in rules:
        cond = None
        for p in phrases:
            hit = low.contains(p.lower())
            cond = hit if cond is None else cond | hit
        cases.append((cond, label))
    return first_match(cases, default)


def classify_tokens(col, dictionary: dict, sep: str = ",") -> Column:
    """Split text on sep, trim, and return the sorted distinct categories of exact matches."""
    pairs = []
    for k, v in dictionary.items():
        pairs += [F.lit(k), F.lit(v)]
    m = F.create_map(*pairs)
    tokens = F.transform(F.split(F.coalesce(_c(col), F.lit("")), sep), lambda t: F.trim(t))
    cats = F.transform(tokens, lambda t: F.try_element_at(m, t))
    return F.array_sort(F.array_distinct(F.filter(cats, lambda x: x.isNotNull())))


def benefit_mix(col) -> Column:
    """Label an array of claim benefit codes.

    The health part (HC, CB or both) comes first, then the gravest major benefit: death, critical
    illness, other.
    """
    a = _c(col)

    def has(code):
        return F.array_contains(a, code)

    major = F.when(has("DTH"), "DEATH").when(has("CI"), "DISEASE").when(has("TPD") | has("ACC"), "OTHER_MAJOR")
    label = F.concat_ws("+", F.when(has("HC"), "HC"), F.when(has("CB"), "CB"), major)
    return F.when(label == "", "NONE").otherwise(label)


def row_extreme(cols, kind: str = "max") -> Column:
    """Row-wise largest or smallest of several columns, skipping NULLs (NULL only when all are)."""
    cs = [_c(c) for c in cols]
    return F.greatest(*cs) if kind == "max" else F.least(*cs)


def product_category(plan_type, plan_code, rules: Sequence[tuple[str, Sequence[str], Sequence[str]]], default: str = "OTHER") -> Column:
    """Product family from configured rules: (family, plan types, plan-code prefixes); the first
    rule whose type list holds the plan type, or one of whose prefixes starts the plan code, wins."""
    cases = []
    for family, types, prefixes in rules:
        cond = _c(plan_type).isin(*types) if types else F.lit(False)
        for p in prefixes:
            cond = cond | _c(plan_code).startswith(p)
        cases.append((cond, family))
    return first_match(cases, default)
