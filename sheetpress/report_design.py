"""Report layout for each mode: its sections, their indicators and the display styles."""

from enum import Enum
from typing import NamedTuple

from sheetpress.vocabulary import (
    GENDER_SHARES,
    INCOME_SHARES,
    ORGANISATIONS,
    PROFIT_SPLIT,
    SELF_EMPLOYED,
)


class Style(Enum):
    """An indicator's display style; the formatting rules are in ``functions.display``."""

    PERCENT = "percent"
    COUNT = "count"
    HEADCOUNT = "headcount"
    HEADCOUNT_AS_TYPED = "headcount-as-typed"
    MONEY = "money"
    PROFIT = "profit"
    GAP = "gap"
    AS_TYPED = "as-typed"
    YES_OR_NO = "yes-or-no"
    YES_NO_OR_BLANK = "yes-no-or-blank"
    CHART = "chart"


class Section(NamedTuple):
    """A report section: the catalog keys of its heading, and its indicators in display order.

    ``chapter_key`` is the heading key for a group of sections that starts with this one.
    """

    heading_keys: tuple[str, ...]
    fields: dict[str, Style]
    chapter_key: str | None = None


def _assign_style(style: Style, *properties: str) -> dict[str, Style]:
    return dict.fromkeys(properties, style)


_ACCOUNTS = _assign_style(Style.MONEY, "q1203", "q1201")
_COOPERATION = _assign_style(
    Style.YES_OR_NO, "q5305a", "q5305b", "q5305c", "q5305d", "ind71"
)
_INCOME_SOURCES = Section(
    ("TXT051",), _assign_style(Style.CHART, *INCOME_SHARES), chapter_key="TXT050"
)

SECTIONS = {
    ORGANISATIONS: (
        Section(
            ("TXT003",),
            _assign_style(Style.PERCENT, *GENDER_SHARES[ORGANISATIONS])
            | {"ind118": Style.HEADCOUNT}
            | _assign_style(Style.HEADCOUNT_AS_TYPED, "q0107", "q0101agrupada")
            | {"ind2": Style.COUNT}
            | _ACCOUNTS,
        ),
        Section(
            ("TXT016",),
            {
                "ind20d": Style.PERCENT,
                "ind97": Style.GAP,
                "ind27": Style.AS_TYPED,
                "ind58": Style.YES_NO_OR_BLANK,
            },
        ),
        Section(
            ("TXT038",),
            _assign_style(Style.YES_OR_NO, "q4104a", "q4104b", "q4104c", "q4104d")
            | {"ind62": Style.YES_NO_OR_BLANK},
        ),
        Section(
            ("TXT045",),
            _assign_style(Style.YES_NO_OR_BLANK, "ind105", "ind78", "ind80"),
        ),
        Section(("TXT030A", "TXT030B"), {"ind254": Style.PERCENT} | _COOPERATION),
        _INCOME_SOURCES,
        Section(("TXT055",), _assign_style(Style.PROFIT, *PROFIT_SPLIT)),
    ),
    SELF_EMPLOYED: (
        Section(
            ("TXT003",),
            _assign_style(Style.PERCENT, *GENDER_SHARES[SELF_EMPLOYED])
            | _assign_style(Style.COUNT, "ind118", "ind1agrupado")
            | _ACCOUNTS,
        ),
        Section(
            ("TXT016",),
            _assign_style(Style.YES_OR_NO, "q3406a", "q3406b", "q3406c", "q3406d"),
        ),
        Section(
            ("TXT038",),
            _assign_style(
                Style.YES_OR_NO, "q4106a", "q4106c", "q4106d", "ind62agrupado"
            ),
        ),
        Section(
            ("TXT045",),
            _assign_style(Style.YES_OR_NO, "q6813a", "q6813b", "q6813c", "q6813d"),
        ),
        Section(("TXT030A", "TXT030B"), {"ind254A": Style.PERCENT} | _COOPERATION),
        _INCOME_SOURCES,
        Section(
            ("TXT055",), _assign_style(Style.YES_OR_NO, "q1415a", "q1415e", "q1415f")
        ),
    ),
}

# Catalog keys of the lead-in text for a group of fields, keyed by the group's first field.
LEAD_IN_KEYS = {"q5305a": "TXT032", "q3406a": "TXT072"}

# Catalog keys of the notes shown instead of a zero headcount.
HEADCOUNT_NOTE_KEYS = {"ind118": "G1", "q0107": "G2", "q0101agrupada": "G3"}


def get_report_fields(mode: str) -> dict[str, Style]:
    """Return all indicators in a mode's report with their styles, in display order."""
    return {
        prop: style
        for section in SECTIONS[mode]
        for prop, style in section.fields.items()
    }
