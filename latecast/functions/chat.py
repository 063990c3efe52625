"""Intent detection for planners' chat messages. Messages must already be trimmed and lower-cased."""

from pyspark.sql import Column
from pyspark.sql.functions import arrays_overlap, lit

from latecast.domain import STEP_DEPENDENCIES
from latecast.functions.text import SPACE_CHARS, WORD_CHARS, matching_labels

# Patterns for standalone confirmations, standalone small talk, and question prefixes.
CONFIRMATIONS = "yes|y|go|go ahead|proceed|sure|ok|okay|confirm|do it|run it|let's go|lets go|yep|yup"
GREETINGS = "hi|hello|hey|thanks|thank you|ok|okay|bye|good morning|good evening|how are you|what can you do|help|who are you"
QUESTION_OPENERS = (
    "what|which|why|how|when|where|who|whose|is|are|was|were|do|does|did|can|could|will|would|should|shall"
    "|tell me|show me|explain|describe|summarize|compare"
)

# Patterns that select a single analysis step.
STEP_PATTERNS = {
    "predict": "predict|delay|late|metric|how.*deliver|missed|overdue|backlog|behind schedule",
    "diagnose": (
        "diagnos|pattern|root cause|why delays|compare historical|trend|breakdown|analysis|insight|driver|factor"
    ),
    "simulate": "simulat|what.if|weather change|scenario|hypothetical|if we",
    "recommend": "recommend|optimiz|improve|reduce delays|action|suggestion|fix|mitigat|resolve|what should",
    "email": "email|alert|notify customers|customer communication|send.*message|inform customer|outreach",
}
# Patterns that select multiple steps: the service review steps or the full pipeline.
SERVICE_STEPS = ("predict", "diagnose", "recommend")
SERVICE_PATTERN = (
    "sla|on.?time|adherence|meet.*target|kpi|delivery performance|performance review"
)
ALL_STEPS_PATTERN = "full pipeline|run all|full analysis|dashboard"

# Whole-word patterns for each scenario condition; * matches any word suffix.
CONDITION_PATTERNS = {
    "stormy weather": "storm*|severe|extreme|cyclone*|thunder*",
    "rainy weather": "rain*|monsoon*",
    "foggy weather": "fog*|mist*",
    "hot weather": "heat*|hot",
    "cold weather": "cold|winter",
    "clear weather": "clear weather|normal weather|good weather",
    **{
        f"{region} region": region
        for region in ("central", "east", "north", "south", "west")
    },
    "express mode": "express",
    "same day mode": "same.?day",
    "two day mode": "two.?day",
    "standard mode": "standard mode|standard delivery",
    **{
        vehicle: vehicle
        for vehicle in ("ev bike", "ev van", "bike", "scooter", "truck")
    },
}

# Makes '.' stop at LF only, and not at Java's other line terminators.
UNIX_LINES_FLAG = "(?d)"


def is_confirmation(message: Column) -> Column:
    return message.rlike(rf"\A(?:{CONFIRMATIONS})[.!{SPACE_CHARS}]*\z")


def is_greeting(message: Column) -> Column:
    return message.rlike(rf"\A(?:{GREETINGS})[.!?{SPACE_CHARS}]*\z")


def is_question(message: Column) -> Column:
    return message.endswith("?") | message.rlike(
        rf"\A(?:{QUESTION_OPENERS})(?![{WORD_CHARS}])"
    )


def extract_requested_steps(message: Column) -> Column:
    """Return the analysis steps requested in the message, in execution order."""

    def build_pattern(step: str) -> str:
        shared_patterns = (
            [ALL_STEPS_PATTERN, SERVICE_PATTERN]
            if step in SERVICE_STEPS
            else [ALL_STEPS_PATTERN]
        )
        return UNIX_LINES_FLAG + "|".join([STEP_PATTERNS[step], *shared_patterns])

    return matching_labels(
        {step: message.rlike(build_pattern(step)) for step in STEP_DEPENDENCIES}
    )


def with_prerequisites(steps: Column) -> Column:
    """Return an array of the given steps and their dependencies, in execution order."""
    required_by = {
        step: [
            other for other, deps in STEP_DEPENDENCIES.items() if step in (other, *deps)
        ]
        for step in STEP_DEPENDENCIES
    }
    return matching_labels(
        {
            step: arrays_overlap(steps, lit(dependents))
            for step, dependents in required_by.items()
        }
    )


def extract_conditions(message: Column) -> Column:
    """Return the weather, regions, modes and vehicles in the message. An 'ev bike' match suppresses 'bike'."""
    mentions = {
        label: message.rlike(_whole_word_pattern(keywords))
        for label, keywords in CONDITION_PATTERNS.items()
    }
    mentions["bike"] = mentions["bike"] & ~mentions["ev bike"]
    return matching_labels(mentions)


def _whole_word_pattern(keywords: str) -> str:
    pattern = keywords.replace("*", f"[{WORD_CHARS}]*").replace(
        " ", f"[{SPACE_CHARS}]+"
    )
    return rf"{UNIX_LINES_FLAG}(?:\A|[^{WORD_CHARS}])(?:{pattern})(?![{WORD_CHARS}])"
