"""Convert bearings to compass points, and parse wind speed and direction from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isopleth.functions.columns import as_column, map_lookup
from isopleth.functions.numeric import nearest_whole

# The 16 compass points, clockwise from north.
COMPASS_POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()
CARDINAL_NAMES = {"N": "North", "E": "East", "S": "South", "W": "West"}
SECTOR_DEGREES = 360 / len(COMPASS_POINTS)


def compass_sector(degrees: Column | str) -> Column:
    """Return the index (0 to 15) of the nearest compass point. Angles outside [0, 360) wrap around."""
    return F.pmod(
        nearest_whole(as_column(degrees) / SECTOR_DEGREES), F.lit(len(COMPASS_POINTS))
    ).cast("int")


def compass_point(sector: Column | str) -> Column:
    """Return the abbreviation of a compass sector, e.g. 'NNE'."""
    return F.get(F.lit(COMPASS_POINTS), sector)


def compass_name(sector: Column | str) -> Column:
    """Return the full name of a compass sector, e.g. 'North North East'."""
    return F.get(
        F.lit(
            [
                " ".join(CARDINAL_NAMES[letter] for letter in point)
                for point in COMPASS_POINTS
            ]
        ),
        sector,
    )


def speed_in_text(text: Column | str) -> Column:
    """Parse the first run of digits and dots as a number. The first comma in the text is a decimal separator."""
    normalized = F.regexp_replace(text, r"\A([^,]*+),", "$1.")
    return F.regexp_extract(normalized, "[0-9.]+", 0).try_cast("double")


def degrees_in_text(text: Column | str) -> Column:
    """Return the bearing of the first whole word that matches one of the eight main compass points, ignoring case."""
    direction = F.regexp_extract(text, "(?i)(?<![a-z])(?:[NS][EW]?|[EW])(?![a-z])", 0)
    return map_lookup(
        F.upper(direction),
        {point: 45 * index for index, point in enumerate(COMPASS_POINTS[::2])},
    )
