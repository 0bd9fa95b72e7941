"""Fixed lookup values used by the reports.

These are the product's own vocabularies: zone codes, the subject groups of
the confidence matrix, the map's tier styling and the English stop words that
the feedback word counts leave out. They are plain constants so that every
job, test and reference query shares one copy.
"""

from __future__ import annotations

# Zone names by zone code, as the school dimension codes them.
ZONES: dict[str, str] = {"1": "East", "2": "West", "3": "North", "4": "South"}


def zone_code(zone: str | int | None) -> str | None:
    """The zone code for a zone given by code or by name ('East' and 1 give '1'); case and spaces count, and other values pass through."""
    if zone is None:
        return None
    return {name: code for code, name in ZONES.items()}.get(str(zone), str(zone))


# Subject taught (survey Q1, exact text) to subject group of the confidence matrix.
SUBJECT_GROUPS: dict[str, str] = {
    "English": "Lang",
    "Chinese": "Lang",
    "Malay": "Lang",
    "Tamil": "Lang",
    "Mathematics": "Math",
    "Science": "Sci",
    "Social Studies": "Social Sci",
    "Music": "Arts",
    "Art": "Arts",
    "Physical Education": "PE",
    "Design & Technology": "Tech",
    "ICT": "Tech",
}

# Subject groups in matrix column order, with the output column name of each.
GROUP_COLUMNS: list[tuple[str, str]] = [
    ("Lang", "lang"),
    ("Math", "math"),
    ("Sci", "sci"),
    ("Social Sci", "social_sci"),
    ("Arts", "arts"),
    ("PE", "pe"),
    ("Tech", "tech"),
]

# Usage tier cut-offs as fractions of the mean usage (both strict).
HIGH_CUTOFF = 0.75
MEDIUM_CUTOFF = 0.40

# Map marker colour and radius per usage tier.
TIER_STYLE: dict[str, tuple[str, int]] = {
    "high": ("#22c55e", 7),
    "medium": ("#f5b03b", 5),
    "low": ("#f05454", 3),
}

# Survey question ids the reports read.
SUBJECT_QUESTION = "Q1"
TIME_SAVED_QUESTION = "Q4"
PROFILE_QUESTION = "Q5"
KNOWLEDGE_QUESTION = "Q6"
CONFIDENCE_QUESTION = "Q7"
CHALLENGES_QUESTION = "Q8"

# Column name for one question's answers when a report lists them alone.
ANSWER_COLUMNS: dict[str, str] = {
    SUBJECT_QUESTION: "subject_answer",
    TIME_SAVED_QUESTION: "time_saved_answer",
    CONFIDENCE_QUESTION: "confidence_answer",
    CHALLENGES_QUESTION: "challenges_answer",
}

# English stop words left out of feedback word counts: the purely alphabetic
# entries of the common NLTK English list, in that list's order (153 words).
# Entries with an apostrophe are absent because cleaning removes apostrophes
# before words are compared.
STOP_WORDS: tuple[str, ...] = tuple(
    """
    i me my myself we our ours ourselves you your yours yourself yourselves
    he him his himself she her hers herself it its itself they them their
    theirs themselves what which who whom this that these those am is are was
    were be been being have has had having do does did doing a an the and but
    if or because as until while of at by for with about against between into
    through during before after above below to from up down in out on off over
    under again further then once here there when where why how all any both
    each few more most other some such no nor not only own same so than too
    very s t can will just don should now
    d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn
    mustn needn shan shouldn wasn weren won wouldn
    """.split()
)
