"""Parser that splits a search query into clauses."""

import math
import re
from decimal import Decimal

# A fuzzy term with no explicit edit distance allows one edit per three characters, up to this cap.
DEFAULT_EDITS = 2
# Exceeds any text length, so a larger edit distance would not add matches.
_MAX_EDITS = 2**31 - 2
# Sentinel for open-ended ranges; exceeds any price in cents.
_MAX_CENTS = 10**18

CLAUSE_SCHEMA = (
    "node int, parent int, depth int, role string, kind string, field string, text string, "
    "edits int, boost double"
)

_CLAUSE_PATTERN = re.compile(
    r"""
    (?: (?P<link> AND | OR | && | \|\| ) (?: \s+ | (?=[("]) ) )?
    (?P<sign> [-+!] | NOT (?: \s+ | (?=[("]) ) )?
    (?: (?P<field> \w+ ) : )?
    (?: "(?P<phrase> [^"]* )"
      | (?P<open> \( )
      | (?P<close> \) )
      | \[ (?P<low> \* | -?[0-9]+ (?: \.[0-9]+ )? ) \s+ TO \s+
           (?P<high> \* | -?[0-9]+ (?: \.[0-9]+ )? ) \]
      | (?P<word> [^\s()"^~]+ )
    )
    (?: ~ (?P<edits> [0-9]* ) )?
    (?: \^ (?P<boost> [0-9]+ (?: \.[0-9]+ )? ) )?
    """,
    re.VERBOSE,
)


def parse_clauses(query: str, default_field: str) -> list[dict]:
    """Parse a query into ``CLAUSE_SCHEMA`` rows, where ``parent`` references the enclosing group.

    Invalid syntax, such as an unmatched quote or parenthesis, is skipped so that shoppers get
    results instead of syntax errors.
    """
    clauses: list[dict] = []
    group_stack = [{"node": -1, "depth": -1, "field": default_field}]
    last_clause_by_group: dict[int, dict] = {}
    for match in _CLAUSE_PATTERN.finditer(query):
        group = group_stack[-1]
        boost = float(match["boost"] or 1)
        if match["close"]:
            if len(group_stack) > 1:
                group_stack.pop()["boost"] = boost
            continue

        is_conjunction = match["link"] in ("AND", "&&")
        previous_clause = last_clause_by_group.get(group["node"])
        if is_conjunction and previous_clause and previous_clause["role"] == "optional":
            previous_clause["role"] = "required"
        if match["sign"] not in (None, "+"):
            role = "excluded"
        else:
            role = "required" if is_conjunction or match["sign"] else "optional"
        clause = {
            "node": len(clauses),
            "parent": group["node"],
            "depth": group["depth"] + 1,
            "role": role,
            "field": match["field"] or group["field"],
            "boost": boost,
            **_parse_predicate(match),
        }
        clauses.append(clause)
        last_clause_by_group[group["node"]] = clause
        if match["open"]:
            group_stack.append(clause)
    return clauses


def _parse_predicate(match: re.Match) -> dict:
    if match["low"]:
        low = _bound_to_cents(match["low"], -_MAX_CENTS)
        high = _bound_to_cents(match["high"], _MAX_CENTS)
        return {
            "kind": "range",
            "text": f"{math.ceil(low)} {math.floor(high)}",
            "edits": 0,
        }
    word = match["word"]
    if word is None:
        return {
            "kind": "group" if match["open"] else "phrase",
            "text": match["phrase"],
            "edits": 0,
        }
    if "*" in word or "?" in word:
        return {"kind": "wildcard", "text": word, "edits": 0}
    if match["edits"] is None:
        return {"kind": "word", "text": word, "edits": 0}
    edit_distance = float(match["edits"] or min(len(word) // 3, DEFAULT_EDITS))
    return {"kind": "fuzzy", "text": word, "edits": int(min(edit_distance, _MAX_EDITS))}


def _bound_to_cents(bound: str, sentinel: int) -> Decimal | int:
    return (
        sentinel
        if bound == "*"
        else max(-_MAX_CENTS, min(Decimal(f"{bound}e2"), _MAX_CENTS))
    )
