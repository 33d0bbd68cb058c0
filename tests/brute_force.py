"""Brute-force reference implementation of fuzzy name matching."""

import re
from difflib import SequenceMatcher
from functools import cache

from tests.support import query_duckdb


@cache
def form(name: str) -> str:
    return " ".join(
        sorted(re.sub(r"\W", " ", re.sub("[\x80-\xff]", "", name)).lower().split())
    )


def similarity_score(query: str, candidate: str) -> int:
    return round(100 * SequenceMatcher(None, query, candidate, autojunk=False).ratio())


def score(query: str, candidate: str) -> int:
    return similarity_score(form(query), form(candidate))


def compute_expected_rankings(folder: str) -> dict[int, list[tuple[str, int, str]]]:
    """Return each request's candidates as (name, score, nif), sorted by descending score."""
    candidates_by_sheet = {}
    for sheet_id, name, nif in query_duckdb(
        folder,
        "SELECT sheet_id, name, nif FROM respondents WHERE known_territory AND name NOTNULL ORDER BY col_no",
    ):
        candidates_by_sheet.setdefault(sheet_id, {}).setdefault(name, nif)
    requests = query_duckdb(
        folder, "SELECT request_id, sheet_id, typed_name FROM name_requests"
    )
    return {
        request_id: sorted(
            (
                (name, score(query, name), nif)
                for name, nif in candidates_by_sheet.get(sheet_id, {}).items()
                if query is not None
            ),
            key=lambda candidate: -candidate[1],
        )
        for request_id, sheet_id, query in requests
    }


def resolutions(folder: str) -> list[tuple]:
    """Return the expected (request_id, status, best_score, name, nif) for each request."""
    picks = dict(query_duckdb(folder, "SELECT request_id, pick FROM name_requests"))
    rows = []
    for request_id, candidates in sorted(compute_expected_rankings(folder).items()):
        pick = picks[request_id]
        if not candidates:
            rows.append((request_id, "no_candidates", None, None, None))
        elif candidates[0][1] >= 95:
            rows.append((request_id, "accepted", candidates[0][1], *candidates[0][::2]))
        elif pick in ("1", "2", "3")[: len(candidates)]:
            rows.append(
                (
                    request_id,
                    "picked",
                    candidates[0][1],
                    *candidates[int(pick) - 1][::2],
                )
            )
        else:
            rows.append((request_id, "review", candidates[0][1], None, None))
    return rows
