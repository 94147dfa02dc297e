"""The collector's feed filter: track terms or a location box."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACK_TERMS = ("malaysia", "msia")
# Longitude and latitude range of the location filter.
MALAYSIA_BOX = (99.64, 1.27, 104.53, 6.72)


def term_match(text, terms=TRACK_TERMS) -> F.Column:
    """Some maximal run of letters, digits or underscores of the lower-cased text is a term."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]+"), 0)
    return F.arrays_overlap(words, F.array(*[F.lit(t) for t in terms]))


def box_match(coordinates, box=MALAYSIA_BOX) -> F.Column:
    """The polygon's longitude and latitude ranges both overlap the box, edges included."""
    poly = F.from_json(coordinates, "array<array<array<double>>>")
    points = F.flatten(poly)
    lons = F.transform(points, lambda p: p[0])
    lats = F.transform(points, lambda p: p[1])
    lon0, lat0, lon1, lat1 = box
    ok = F.size(points) > 0
    return F.when(ok, (F.array_min(lons) <= lon1) & (F.array_max(lons) >= lon0)
                  & (F.array_min(lats) <= lat1) & (F.array_max(lats) >= lat0))


def filter_feed(posts: DataFrame, terms=TRACK_TERMS, box=MALAYSIA_BOX) -> DataFrame:
    """Keep posts with a track term or a place overlapping the box; adds ``term`` and ``box``."""
    flagged = posts.withColumns({"term": term_match(F.col("text"), terms),
                                 "box": box_match(F.col("place.bounding_box.coordinates"), box)})
    return flagged.filter(F.coalesce(F.col("term"), F.lit(False)) | F.coalesce(F.col("box"), F.lit(False)))
