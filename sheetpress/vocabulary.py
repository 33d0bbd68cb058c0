"""Constants shared by the questionnaire, the translation catalog and the report store."""

# Modes: the last word of a sheet's file name identifies the respondent type.
ORGANISATIONS = "entidades"
SELF_EMPLOYED = "autonomas"
MODES = (ORGANISATIONS, SELF_EMPLOYED)

# Properties that identify a respondent.
NIF = "NIF"
NAME = "Nombre"
LANGUAGES = "Idioma"
ASSESSMENT = "auditoria_balance"
LOGO = "Logo"
EMAIL = "Correo electrónico"
MEMBER_CODE = "código entidad"
CONSENT = "Público?"
REQUIRED_PROPERTIES = (NAME, NIF, LANGUAGES, ASSESSMENT)

# Indicators that jobs reference by name.
INCOME = "q1203"
EXPENSES = "q1201"
WORKERS = "ind118"
PAY_GAP = "ind97"
SALARY_RATIO = "ind27"
ETHICAL_FINANCE = "ind71"
CARE_SPACES = "ind105"
LABOUR_RULES = "ind78"
INCOME_SHARES = ("ind6", "ind7", "ind67agru")
PROFIT_SPLIT = ("q1405", "q1406", "q1413")
GENDER_SHARES = {
    ORGANISATIONS: ("ind1d", "ind1h", "ind1a"),
    SELF_EMPLOYED: ("ind1agrupadod", "ind1agrupadoh", "ind1agrupadoa"),
}

# Registry kinds whose answers are parsed into typed values; every other property is plain text.
AMOUNT_KINDS = ("int", "float")
NUMERIC_KINDS = (*AMOUNT_KINDS, "combined")
INDICATOR_KINDS = (*NUMERIC_KINDS, "boolean")

# Sentinel codes that replace a value and give the reason it is not applicable.
LABOUR_CODES = ("T1", "T2", "T3", "T4")
NO_PROFIT_CODE = "R1"
REASON_CODES = (
    "E1",
    "E2",
    "E3",
    "E4",
    "E5",
    "E6",
    "E7",
    "E8",
    "E9",
    "S1",
    *LABOUR_CODES,
    NO_PROFIT_CODE,
)

# Language codes and their columns in the translation catalog.
CATALOG_LANGUAGES = {
    "cas": "castellano",
    "en": "english",
    "cat": "catala",
    "eus": "euskera",
    "gal": "galego",
    "ast": "asturianu",
}
BASQUE = "eus"

# Attributes that a respondent's pages inherit from the territory.
TERRITORY_ATTRIBUTES = ("logo_1", "logo_2", "web", "email")
