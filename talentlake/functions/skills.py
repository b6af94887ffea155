"""Skill lists: structured key skills and the ordered union with text hits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentlake.functions import json as J


def key_skill_names(key_skills: Column) -> Column:
    """Lower-cased ``name`` of every object in a JSON array of key skills.

    Elements that are not objects are skipped.  The rule is all-or-nothing:
    if any object lacks a ``name`` or its name is not a JSON string, the whole
    list is empty.  NULL, empty, unparseable text (``NaN``) and JSON that is
    not an array (a bare object) give an empty list.  Never NULL.
    """

    def names(objects: Column) -> Column:
        well_formed = F.forall(
            objects, lambda e: F.coalesce(J.json_type(J.field(e, "$.name")) == "STRING", F.lit(False))
        )
        return F.when(F.coalesce(well_formed, F.lit(False)), F.transform(objects, lambda e: F.lower(J.json_str(e, "$.name")))).otherwise(
            F.array().cast("array<string>")
        )

    elements = J.once(key_skills, lambda text: F.try_variant_get(J.parse(text), "$", "array<variant>"))
    return J.once(F.filter(elements, lambda e: J.is_object(e)), names)


def merge_skills(first: Column, second: Column) -> Column:
    """``first`` then ``second``, keeping the first occurrence of each string.

    A NULL side counts as empty, so the result is never NULL.
    """
    empty = F.array().cast("array<string>")
    return F.array_distinct(F.concat(F.coalesce(first, empty), F.coalesce(second, empty)))


def known_skills(skills: Column) -> Column:
    """A user's known skills: elements lower-cased, untrimmed, NULL elements
    dropped; a NULL list knows nothing."""
    return F.array_distinct(
        F.transform(F.filter(F.coalesce(skills, F.array().cast("array<string>")), lambda s: s.isNotNull()),
                    lambda s: F.lower(s))
    )
