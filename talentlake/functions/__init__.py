"""``Column -> Column`` building blocks shared by the operators."""

from talentlake.functions.json import json_bool, json_int, json_str, parse
from talentlake.functions.numeric import pct
from talentlake.functions.skills import key_skill_names, known_skills, merge_skills
from talentlake.functions.text import has_substring, has_word, normalize_skill, strip_html, term_kind
from talentlake.functions.time import batch_location, instant, iso_utc_minute, week_start_utc

__all__ = [
    "batch_location",
    "has_substring",
    "has_word",
    "instant",
    "iso_utc_minute",
    "json_bool",
    "json_int",
    "json_str",
    "key_skill_names",
    "known_skills",
    "merge_skills",
    "normalize_skill",
    "parse",
    "pct",
    "strip_html",
    "term_kind",
    "week_start_utc",
]
