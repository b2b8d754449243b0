"""Finding which source column plays each role, by searching snake-cased names.

Rules are tried in order. An explicit mapping always wins, a column takes at most one
role per table, and within a rule the tokens are tried in their listed priority.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rule:
    """How to find one role's column.

    ``exact``: names tried in priority order. ``contains``: groups of tokens tried in
    order, each group matching a name holding all of its tokens. ``suffixes``: endings
    tried last. ``many`` collects every match instead of the first.
    """

    exact: tuple[str, ...] = ()
    contains: tuple[tuple[str, ...], ...] = ()
    suffixes: tuple[str, ...] = ()
    many: bool = False
    fallback: tuple[tuple[str, ...], ...] = field(default=())


KEY = Rule(exact=("cms_certification_number", "provider_number", "facility_ccn", "cms_ccn", "ccn"),
           contains=(("ccn",),))

# Role rules for each extract, in the order roles are claimed.
TABLE_ROLES: dict[str, dict[str, Rule]] = {
    "provider_info": {
        "key": KEY,
        "numerics": Rule(contains=(("number_of_certified_beds",), ("average_number_of_residents_per_day",),
                                   ("overall_rating",), ("staffing_rating",), ("rn_staffing_rating",),
                                   ("qm_rating",)), many=True),
    },
    "penalties": {
        "key": KEY,
        "date": Rule(contains=(("date",), ("effective",), ("from",), ("start",), ("issued",))),
        "amount": Rule(contains=(("fine",), ("amount",), ("penalty",), ("cmp",))),
        "flag": Rule(contains=(("denial",),)),
    },
    "survey_dates": {
        "key": KEY,
        "dates": Rule(contains=(("health", "survey", "date"),), many=True,
                      fallback=(("health", "date"),)),
    },
    "survey_summary": {
        "key": KEY,
        "counters": Rule(contains=(("count",), ("complaint",), ("revisit",), ("deficien",), ("tag",)), many=True),
    },
    "health_citations": {
        "key": KEY,
        "severity": Rule(contains=(("scope", "severity"), ("severity",))),
        "date": Rule(contains=(("date",), ("survey",), ("visit",))),
    },
    "vbp_performance": {
        "key": KEY,
        "value": Rule(contains=(("multiplier",), ("incentive",))),
    },
    "qm_claims": {
        "key": KEY,
        "measure": Rule(exact=("measure_id",), contains=(("measure", "id"),)),
        "value": Rule(exact=("value", "rate", "score", "pct", "percent", "measure_value")),
        "period_start": Rule(contains=(("date", "period", "start"), ("date", "start")),
                             suffixes=("start_date", "period_start")),
        "period_end": Rule(contains=(("date", "period", "end"), ("date", "end")),
                           suffixes=("end_date", "period_end")),
    },
}
TABLE_ROLES["qm_mds"] = TABLE_ROLES["qm_claims"]


def _matches(name: str, tokens: tuple[str, ...]) -> bool:
    return all(t in name for t in tokens)


def _find(rule: Rule, free: list[str]) -> list[str]:
    found: list[str] = []
    for e in rule.exact:
        if e in free and e not in found:
            found.append(e)
            if not rule.many:
                return found
    for groups in (rule.contains, rule.fallback):
        if found and groups is rule.fallback:
            break
        for tokens in groups:
            for name in free:
                if _matches(name, tokens) and name not in found:
                    found.append(name)
                    if not rule.many:
                        return found
    for suf in rule.suffixes:
        for name in free:
            if name.endswith(suf) and name not in found:
                found.append(name)
                if not rule.many:
                    return found
    return found


def resolve_roles(columns: list[str], rules: dict[str, Rule],
                  explicit: dict[str, str | list[str]] | None = None) -> dict[str, str | list[str] | None]:
    """Map each role to its column (or list of columns for ``many`` rules); None if absent."""
    explicit = dict(explicit or {})
    taken = {c for v in explicit.values() for c in ([v] if isinstance(v, str) else v)}
    out: dict[str, str | list[str] | None] = {}
    for role, rule in rules.items():
        if role in explicit:
            out[role] = explicit[role]
            continue
        free = [c for c in columns if c not in taken]
        found = _find(rule, free)
        if rule.many:
            out[role] = found
            taken.update(found)
        else:
            out[role] = found[0] if found else None
            if found:
                taken.add(found[0])
    return out


def table_roles(table_name: str, columns: list[str],
                explicit: dict[str, str | list[str]] | None = None) -> dict[str, str | list[str] | None]:
    """Resolve the roles of one known extract."""
    return resolve_roles(columns, TABLE_ROLES[table_name], explicit)
