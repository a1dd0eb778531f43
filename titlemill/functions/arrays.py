"""Helpers for processing arrays without exploding them into rows."""


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Inside a lambda, Spark would otherwise re-evaluate a common subexpression on every use.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def array_group_by(items: str, key: str, summary: str) -> str:
    """Group a non-empty array of structs by ``key``, which must be their first field.

    Return one ``summary`` per key. That expression can refer to the group's sorted array as ``same``.
    """
    group_starts = f"filter(sequence(0, size(items) - 1), n -> n = 0 OR items[n].{key} != items[n - 1].{key})"
    group_items = "transform(sequence(start, coalesce(get(starts, k + 1), size(items)) - 1), n -> items[n])"
    aggregates = f"transform(starts, (start, k) -> {let('same', group_items, summary)})"
    return let("items", f"sort_array({items})", let("starts", group_starts, aggregates))
