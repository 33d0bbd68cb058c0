"""The property registry of the standard questionnaire, for teams that do not maintain their own."""

from pyspark.sql import DataFrame, SparkSession

from sheetpress.functions.expressions import constant
from sheetpress.report_design import get_report_fields
from sheetpress.sources.tables import SCHEMAS
from sheetpress.vocabulary import LABOUR_CODES, MODES, NO_PROFIT_CODE

# Properties grouped by kind, each mapped to its label's catalog key, or None if reports show no label.
_LABELS_BY_KIND = {
    "info": dict.fromkeys(
        [
            "Codigo Territorio",
            "código entidad",
            "Correo electrónico",
            "Público?",
            "Idioma",
            "auditoria/balance",
            "Logo",
            "NIF",
            "Nombre",
        ]
    ),
    "ignore": dict.fromkeys(
        ["nan", "Código", "titulo de la lista", "titulo del gráfico"]
    ),
    "int": {
        "ind1d": "TXT005",
        "ind1h": "TXT006",
        "ind1a": "TXT007",
        "ind1agrupado": "TXT004",
        "ind1agrupadod": "TXT005",
        "ind1agrupadoh": "TXT006",
        "ind1agrupadoa": "TXT007",
        "ind2": "TXT004",
        "ind3d": None,
        "ind3h": None,
        "ind3a": None,
        "ind6": "TXT052",
        "ind7": "TXT053",
        "ind20d": "TXT017",
        "ind67agru": "TXT054",
        "ind97": "TXT020",
        "ind118": "TXT008",
        "ind254": "TXT031",
        "ind254A": "TXT031",
        "q1201": "TXT015",
        "q1203": "TXT014",
        "q1405": "TXT056",
        "q1406": "TXT057",
        "q1413": "TXT058",
    },
    "combined": {"ind27": "TXT018", "q0101agrupada": "TXT012", "q0107": "TXT010"},
    "boolean": {
        "ind58": "TXT027",
        "ind62": "TXT043",
        "ind62agrupado": "TXT043",
        "ind71": "TXT037",
        "ind78": "TXT047",
        "ind80": "TXT048",
        "ind105": "TXT046",
        "q1415a": "TXT058",
        "q1415e": "TXT071",
        "q1415f": "TXT054",
        "q3406a": "TXT063",
        "q3406b": "TXT064",
        "q3406c": "TXT062",
        "q3406d": "TXT065",
        "q4104a": "TXT039",
        "q4104b": "TXT040",
        "q4104c": "TXT041",
        "q4104d": "TXT042",
        "q4106a": "TXT039",
        "q4106c": "TXT041",
        "q4106d": "TXT066",
        "q5305a": "TXT033",
        "q5305b": "TXT034",
        "q5305c": "TXT035",
        "q5305d": "TXT036",
        "q6813a": "TXT067",
        "q6813b": "TXT068",
        "q6813c": "TXT069",
        "q6813d": "TXT070",
    },
}

# The reason codes that trigger a note for each property.
_NOTE_CODES = {
    "ind20d": ("E1", "E3", "E4", "E7", "E8", "T2"),
    "ind27": ("E5", "E6", "E7"),
    "ind58": ("E8", "E9"),
    "ind62": ("S1",),
    "ind78": LABOUR_CODES,
    "ind80": LABOUR_CODES,
    "ind97": ("E2", "E3", "E4", "E5"),
    "ind105": LABOUR_CODES,
    "q1405": (NO_PROFIT_CODE,),
}

STANDARD_PROPERTIES = [
    {
        "property": prop,
        "kind": kind,
        "label_key": label_key,
        "shown_in": [mode for mode in MODES if prop in get_report_fields(mode)],
        "note_codes": list(_NOTE_CODES.get(prop, ())),
    }
    for kind, labels in _LABELS_BY_KIND.items()
    for prop, label_key in labels.items()
]


def standard_registry(spark: SparkSession) -> DataFrame:
    """Return ``STANDARD_PROPERTIES`` as a DataFrame with the ``property_registry`` schema."""
    return spark.tvf.inline(
        constant(STANDARD_PROPERTIES, f"array<struct<{SCHEMAS['property_registry']}>>")
    )
