"""Default parameters of the ranking model.

Every job takes these as overridable arguments; the values here are the
defaults that reproduce the published ranking.
"""

from __future__ import annotations

# Legal limits for drinking water, as (parameter, lower bound or None, upper bound).
# Names must match the register's parameter text exactly; bounds are inclusive.
# PH, hardness and the Langelier index are ranges; every other entry is an upper bound.
WATER_LIMITS: tuple[tuple[str, float | None, float], ...] = (
    ("PH", 6.5, 9.5),
    ("Dureza Total (CaCO3)", 150.0, 500.0),
    ("Indice de Langelier", -0.5, 0.5),
    ("Escherichia coli", None, 0.0),
    ("Bacterias coliformes", None, 0.0),
    ("Enterococo", None, 0.0),
    ("Clostridium perfringens (incluidas las esporas)", None, 0.0),
    ("Colifagos somáticos", None, 0.0),
    ("Legionella spp", None, 0.0),
    ("Benzo(a)pireno (CAS 50-32-8)", None, 0.01),
    ("Suma 4 Hidrocarburos Policíclicos Aromáticos (HPA)", None, 0.1),
    ("Actividad a total", None, 0.1),
    ("Dosis Indicativa (Suma radionucleidos) DI", None, 0.1),
    ("Amonio", None, 0.5),
    ("Nitritos", None, 0.5),
    ("Cloruro de Vinilo (CAS 75-01-4)", None, 0.5),
    ("Suma total Plaguicidas", None, 0.5),
    ("Cloro libre residual", None, 1.0),
    ("Boro", None, 1.0),
    ("Mercurio", None, 1.0),
    ("Benceno (CAS 71-43-2)", None, 1.0),
    ("Actividad b resto", None, 1.0),
    ("Fluoruro", None, 1.5),
    ("Carbono Orgánico total", None, 2.0),
    ("Cloro combinado residual", None, 2.0),
    ("Olor", None, 3.0),
    ("Sabor", None, 3.0),
    ("1,2-Dicloroetano (CAS 107-06-2)", None, 3.0),
    ("Oxidabilidad", None, 5.0),
    ("Cadmio", None, 5.0),
    ("Antimonio", None, 5.0),
    ("Turbidez", None, 6.0),
    ("Selenio", None, 10.0),
    ("Arsénico", None, 10.0),
    ("Plomo", None, 10.0),
    ("Bromato", None, 10.0),
    ("Suma 2 Tricloroeteno + Tetracloroeteno", None, 10.0),
    ("Potasio", None, 12.0),
    ("Color", None, 15.0),
    ("Níquel", None, 20.0),
    ("Manganeso", None, 50.0),
    ("Magnesio", None, 50.0),
    ("Cromo total", None, 50.0),
    ("Cianuro total", None, 50.0),
    ("Nitrato", None, 50.0),
    ("Recuento de colonias a 22ºC", None, 100.0),
    ("Calcio", None, 100.0),
    ("Suma 4 Trihalometanos (THM)", None, 100.0),
    ("Radon", None, 100.0),
    ("Tritio", None, 100.0),
    ("Aluminio", None, 200.0),
    ("Hierro", None, 200.0),
    ("Sodio", None, 200.0),
    ("Cloruro", None, 250.0),
    ("Sulfato", None, 250.0),
    ("Cobre", None, 2000.0),
    ("Conductividad", None, 2500.0),
)

PH_PARAMETER = "PH"
HARDNESS_PARAMETER = "Dureza Total (CaCO3)"

# Non-potability: weights of the hardness, pH and failure penalties.
NON_POTABILITY_WEIGHTS = {"hardness": 0.65, "ph": 0.20, "failures": 0.15}
HARDNESS_RANGE = (150.0, 500.0)
PH_RANGE = (6.5, 9.5)

# Island and enclave zones: name, (lat min, lat max), (lon min, lon max); first match wins.
ZONES: tuple[tuple[str, tuple[float, float], tuple[float, float]], ...] = (
    ("islas_canarias", (27.0, 29.5), (-18.5, -13.0)),
    ("islas_baleares", (38.5, 40.5), (1.0, 5.0)),
    ("ceuta_melilla", (35.0, 36.0), (-5.5, -2.5)),
)
DEFAULT_ZONE = "peninsula"

EARTH_RADIUS_KM = 6371.0

# Radii tried, in order, when linking towns to reservoirs.
RESERVOIR_RADII_KM: tuple[int, ...] = (50, 75, 100, 160)

# Number of nearest SPI stations linked to each town.
NEAREST_STATIONS = 2

# SPI timescale columns (months) and the weight of each scale; other scales weigh 1.
SPI_SCALES: tuple[int, ...] = (1, 3, 6, 12, 24)
SPI_SCALE_WEIGHTS = {24: 10, 12: 5, 6: 2}
SPI_DRY_THRESHOLD = -1.0
# Intensity escalation: multiplier for the worst dry value, first threshold met wins.
SPI_ESCALATION = ((-2.0, 3.0), (-1.5, 2.0))
INTENSITY_WEIGHT = 12.0
DURATION_WEIGHT = 3.0
# Weight of a station named after the town when blending its two nearest stations.
OWN_STATION_WEIGHT = 0.65

# Levels before this instant are ignored by the reservoir risk.
RESERVOIR_HISTORY_START = "2015-01-01 00:00:00"

# Regional composite: population x (bottled + non-potable) + water stress.
REGIONAL_WEIGHTS = {"bottled": 0.55, "non_potable": 0.225, "stress": 0.225}

# Final score: driver column and weight, summed in this order.
SCORE_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("generation_norm", 0.10),
    ("drought_norm", 0.1325),
    ("non_potability_norm", 0.2125),
    ("demographic_fit_norm", 0.16),
    ("income_norm", 0.17),
    ("region_norm", 0.225),
)
TOP_N = 50

# Reservoir lookup: terms tried in order before the name; places use the name alone.
RESERVOIR_TERMS: tuple[str, ...] = ("embalse", "encoro", "presa", "embassament", "urtegia", "pantano")
COUNTRY_SUFFIX = ", España"

# Imputation features: centre used for the distance feature, and the cluster count.
IMPUTATION_CENTRE = (40.4168, -3.7038)
GEO_CLUSTERS = 20
