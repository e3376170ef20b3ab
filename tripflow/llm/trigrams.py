"""Which trigrams a text must hold for a regular expression to match in it.

A query is a list of alternatives, each a set of trigrams that all have to
occur.  Expressions without a mandatory trigram have no query: None.
"""

from __future__ import annotations

import re._parser as syntax
from itertools import product

#: Beyond so many strings, a part of an expression counts as one that can match anything.
MOST_STRINGS = 64


def _merge(parts: list[set[str]]) -> set[str] | None:
    count = 1
    for p in parts:
        count *= len(p)
    return {"".join(x) for x in product(*parts)} if count <= MOST_STRINGS else None


def _strings(op, value) -> set[str] | None:
    """All strings, in lower case, that a part can match; None if there are too many to list."""
    if op is syntax.LITERAL:
        return {chr(value).lower()}
    if op is syntax.IN:
        if any(kind is not syntax.LITERAL for kind, _ in value):
            return None
        return {chr(c).lower() for _, c in value}
    if op is syntax.SUBPATTERN:
        return _all(value[-1])
    if op is syntax.BRANCH:
        found = [_all(branch) for branch in value[1]]
        return set().union(*found) if all(x is not None for x in found) else None
    if op is syntax.MAX_REPEAT and value[1] is not syntax.MAXREPEAT and value[1] <= 4:
        own = _all(value[2])
        repeats = [_merge([own] * n) for n in range(value[0], value[1] + 1)] if own is not None else [None]
        return set().union(*repeats) if all(x is not None for x in repeats) else None
    return None


def _all(parts) -> set[str] | None:
    found = [_strings(op, value) for op, value in parts]
    return _merge(found) if all(x is not None for x in found) else None


def _runs(parts) -> list[set[str]]:
    """For each stretch of listable parts in a sequence, the strings of which one has to occur."""
    runs, run = [], {""}
    for op, value in parts:
        own = _strings(op, value)
        longer = _merge([run, own]) if own is not None else None
        if longer is not None:
            run = longer
            continue
        runs.append(run)
        run = own or {""}
        if op is syntax.SUBPATTERN:
            runs += _runs(value[-1])
        elif op is syntax.MAX_REPEAT and value[0]:
            runs += _runs(value[2])
    return [*runs, run]


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """The alternatives of the most selective stretch of ``pattern``, trigrams in lower case.

    An alternative that holds all trigrams of another one adds nothing and is left out.
    """
    usable = [run for run in _runs(syntax.parse(pattern)) if min(map(len, run)) >= 3]
    if not usable:
        return None
    best = max(usable, key=lambda run: min(map(len, run)))
    sets = {frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in best}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)
