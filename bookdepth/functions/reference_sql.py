"""DuckDB expressions used by the reference SQL that tests compare queries with.

They restate, in DuckDB's dialect, the number grammar of
``bookdepth.functions.numbers`` and the weighted depth of
``bookdepth.functions.depth``.
"""

# Java floating-point literal grammar (RE2 syntax, whole-string match).
DUCK_NUMBER_RE = (
    r"[\x00-\x20]*[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)"
    r"[\x00-\x20]*"
)


def duck_valid(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{DUCK_NUMBER_RE}'), false)"


def duck_hex_digits(h: str) -> str:
    return (f"list_reduce(list_prepend(0::DOUBLE, list_transform(string_split({h}, ''), "
            f"lambda c: (instr('0123456789abcdef', lower(c)) - 1)::DOUBLE)), lambda a, b: a * 16 + b)")


def duck_double(x: str) -> str:
    """Value of a number text, null unless valid."""
    t = f"regexp_replace(regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[fFdD]$', '')"
    hx = f"regexp_extract({t}, '^([+-]?)0[xX]([0-9a-fA-F]*)\\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)$', ['s', 'i', 'f', 'e'])"
    hexval = (f"(CASE WHEN {hx}.s = '-' THEN -1.0 ELSE 1.0 END) * "
              f"({duck_hex_digits(hx + '.i')} + {duck_hex_digits(hx + '.f')} / pow(16, length({hx}.f))) "
              f"* pow(2, CAST({hx}.e AS INTEGER))")
    return (f"(CASE WHEN NOT {duck_valid(x)} THEN NULL "
            f"WHEN regexp_matches({t}, '0[xX]') THEN {hexval} "
            f"ELSE TRY_CAST({t} AS DOUBLE) END)")


def duck_side_valid(side: str) -> str:
    return f"list_bool_and(list_prepend(true, list_transform({side}, lambda l: {duck_valid('l.price')} AND {duck_valid('l.quantity')})))"


def duck_weighted(side: str) -> str:
    """Weighted depth of the first ten levels, folded left from 0.0 like Spark's aggregate."""
    q = f"list_transform({side}[1:10], lambda l: {duck_double('l.quantity')})"
    return (f"list_reduce(list_prepend(0::DOUBLE, list_transform({q}, lambda x, i: x * (1::DOUBLE - (i - 1) * 0.1::DOUBLE))), "
            f"lambda a, b: a + b)")


def duck_imbalance(wb: str, wa: str) -> str:
    return f"(CASE WHEN {wb} + {wa} = 0 THEN 0.0 ELSE ({wb} - {wa}) / ({wb} + {wa}) END)"
