"""Preset catalogue for the Canadian global deterministic (GDPS) and ensemble (GEPS) weather models."""

from ridgecast.catalogue import Catalogue, Layer

# Map service layer names, in report order, with their report labels and daily aggregation rules.
GLOBAL_MODELS = Catalogue(
    (
        Layer("GDPS.ETA_TT", "Air temperature [°C]", "min_max"),
        Layer("GDPS.ETA_PN-SLP", "Sea level pressure [Pa]", "mean"),
        Layer("GDPS.ETA_HR", "Relative humidity [%]", "mean"),
        Layer("GDPS.ETA_RN", "Rain accumulation [kg/(m^2)]", "total"),
        Layer("GDPS.ETA_SN", "Snow accumulation [kg/(m^2)]", "snow_depth"),
        Layer(
            "GDPS.PRES_WD.800.3h",
            "Wind direction at 850.0 mb (3 hourly forecast) [°]",
            "wind_direction",
        ),
        Layer(
            "GDPS.PRES_WSPD.800.3h",
            "Winds at 800.0 mb (3 hourly forecast) [m/s]",
            "wind_class",
        ),
        Layer(
            "GEPS.DIAG.3_TT.ERMEAN",
            "Air temperature at 2 m above ground [°C] (mean)",
            "min_max",
        ),
        Layer(
            "GEPS.DIAG.3_TT.ERC25",
            "Air temperature at 2 m above ground [°C] (25th percentile)",
            "min_max",
        ),
        Layer(
            "GEPS.DIAG.3_TT.ERC75",
            "Air temperature at 2 m above ground [°C] (75th percentile)",
            "min_max",
        ),
        Layer(
            "GEPS.DIAG.3_WCF.ERMEAN",
            "Wind chill factor at 2 m above ground [°C] (mean)",
            "min_max",
        ),
        Layer(
            "GEPS.DIAG.24_PRMM.ERGE1",
            "Quantity of precipitation >= 1 mm [probability %]",
            "snapshot",
        ),
        Layer("GEPS.DIAG.24_RNMM.ERGE1", "Rain >= 1 mm [probability %]", "snapshot"),
        Layer("GEPS.DIAG.24_RNMM.ERGE10", "Rain >= 10 mm [probability %]", "snapshot"),
        Layer("GEPS.DIAG.24_RNMM.ERGE25", "Rain >= 25 mm [probability %]", "snapshot"),
        Layer("GEPS.DIAG.24_RNMM.ERMEAN", "Rain (mean)", "snapshot"),
        Layer("GEPS.DIAG.24_RNMM.ERC25", "Rain (25th percentile)", "snapshot"),
        Layer("GEPS.DIAG.24_RNMM.ERC75", "Rain (75th percentile)", "snapshot"),
        Layer("GEPS.DIAG.24_SNMM.ERGE1", "Snow >= 1 mm [probability %]", "snapshot"),
        Layer("GEPS.DIAG.24_SNMM.ERGE10", "Snow >= 10 mm [probability %]", "snapshot"),
        Layer("GEPS.DIAG.24_SNMM.ERGE25", "Snow >= 25 mm [probability %]", "snapshot"),
        Layer("GEPS.DIAG.24_SNMM.ERMEAN", "Snow (mean)", "snapshot"),
        Layer("GEPS.DIAG.24_SNMM.ERC25", "Snow (25th percentile)", "snapshot"),
        Layer("GEPS.DIAG.24_SNMM.ERC75", "Snow (75th percentile)", "snapshot"),
    )
)
