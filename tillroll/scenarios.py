"""Parse tariffs and rule sets from strings such as ``proposed:per_dollar=8,multiplier=3``."""

from collections.abc import Callable, Sequence
from typing import TypeVar

Scenario = TypeVar("Scenario")


def parse_settings(text: str) -> dict[str, str]:
    """Parse a string such as ``a=1,b=2`` into a dict, lowercasing keys and values."""
    settings: dict[str, str] = {}
    for item in text.split(","):
        key, _, value = (part.strip() for part in item.lower().partition("="))
        if not key or not value or key in settings:
            raise ValueError(f"{item!r} is not a new KEY=VALUE in {text!r}")
        settings[key] = value
    return settings


def parse_named(parse: Callable[[str], Scenario], text: str) -> tuple[str, Scenario]:
    """Split ``name:settings`` and return the name and the result of ``parse(settings)``."""
    name, separator, settings = text.partition(":")
    if not separator:
        raise ValueError(f"{text!r} does not start with a name and a colon")
    return name.strip(), parse(settings)


def require_distinct_names(scenarios: Sequence[tuple[str, object]]) -> None:
    """Raise ``ValueError`` if there are no scenarios, or if any name is empty or duplicated."""
    names = [name for name, _ in scenarios]
    if not names or not all(names) or len(set(names)) < len(names):
        raise ValueError(
            f"each scenario needs a name of its own, but the names are {names}"
        )
