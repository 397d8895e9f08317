"""Labels that appear in stored tables and model replies. Consumers match them exactly."""

# River seasons.
LOW_WATER = "Vazante"
FLOOD = "Cheia"
UNKNOWN_SEASON = "Indeterminado"

# Pressure classes of a facility-month, most severe first.
CRITICAL = "Critical"
HIGH = "High"
NORMAL = "Normal"
UNDETERMINED = "Indetermined"

# Weak signals of a facility-month. The first two are followed by a disease name.
WATCHLIST_SIGNAL = "ALERT: Case(s) of "
EMERGING_SIGNAL = "Emergentes: "
STABLE_SIGNAL = "Estável"

# Placeholders for unknown values.
NOT_AVAILABLE = "N/A"
NO_DISEASE = "None"
UNKNOWN_DIAGNOSIS = "Diagnóstico não identificado"
UNKNOWN_PROCEDURE = "Unknown Procedure"
UNKNOWN_MUNICIPALITY = "Unknown"

# Grouping key value for subtotal rows.
ALL = "ALL"

# Focus areas for model prompts.
HOSPITAL_FOCUS = "CLÍNICO-HOSPITALAR (Demanda Aguda)"
PRIMARY_CARE_FOCUS = "PREVENÇÃO E ATENÇÃO PRIMÁRIA (APS)"

# Allowed values in model replies, and the dashboard's fallback for any other value.
ALERT_LEVELS = LOW_ALERT, MEDIUM_ALERT, HIGH_ALERT = ("Baixo", "Médio", "Alto")
STRATEGIES = ("Tratamento Local", "Remoção", "Itinerância")
DEFAULT_STRATEGY = "Padrão"

# Dashboard labels for unit types and months.
RIVER_UNIT = "UBS Fluvial"
LAND_UNIT = "Unidade Terrestre"
MONTH_NAMES = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)
