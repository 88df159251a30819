"""Row-wise top-k and argmin over a fixed set of SQL expressions."""

from collections.abc import Mapping, Sequence

from orbitherm.functions.sql import quoted


def top_k_columns_sql(named_exprs: Mapping[str, str], k: int) -> str:
    """Build SQL for a row's `k` largest values as a (`name`, `value`) array, with ties by name."""
    structs_sql = ", ".join(
        f"struct(-({expr}) AS negated, {quoted(name)} AS name)"
        for name, expr in named_exprs.items()
    )
    top_k_sql = f"slice(sort_array(array({structs_sql})), 1, {k})"
    return f"transform({top_k_sql}, pair -> struct(pair.name AS name, -pair.negated AS value))"


def argmin_sql(exprs: Sequence[str]) -> str:
    """Build SQL for the zero-based index of a row's minimum value, taking the first on ties."""
    args_sql = ", ".join(exprs)
    return f"int(array_position(array({args_sql}), least({args_sql})) - 1)"
