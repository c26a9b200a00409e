"""Tariff definitions: customer prices and courier pay rates."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import first_matching_value
from tillroll.scenarios import parse_settings

# A scale of 4 holds the product of a two-decimal rate and a two-decimal distance without rounding.
UNROUNDED_MONEY = "decimal(20,4)"


@dataclass(frozen=True)
class Tariff:
    """Pizza prices by name, price per extra topping and courier rate per kilometre, in dollars.

    Revenue has an integer type if the prices are integers, and a decimal type otherwise.
    """

    pizza_prices: Mapping[str, int | Decimal]
    extra_price: int | Decimal
    rate_per_km: Decimal

    def __post_init__(self):
        for amount in (*self.pizza_prices.values(), self.extra_price, self.rate_per_km):
            _parse_amount(str(amount))

    @classmethod
    def parse(cls, text: str) -> "Tariff":
        """Parse a tariff such as ``Meatlovers=13.50,Vegetarian=11,extra=0.75,km=0.45``."""
        prices = {
            key: _parse_amount(value) for key, value in parse_settings(text).items()
        }
        if not {"extra", "km"} <= prices.keys():
            raise ValueError(f"the tariff {text!r} needs a price for both extra and km")
        extra_price = prices.pop("extra")
        rate_per_km = Decimal(prices.pop("km"))
        return cls(prices, extra_price, rate_per_km)

    def pizza_price(self) -> Column:
        """Return the price for ``pizza_name``, matched case-insensitively, or 0 if unlisted."""
        name_col = F.lower("pizza_name")
        rules = [
            (name_col == name.lower(), price)
            for name, price in self.pizza_prices.items()
        ]
        return first_matching_value(rules, default=0)

    def price_list(self, pizza_names_df: DataFrame) -> DataFrame:
        """Return a lookup table of ``price`` by ``pizza_id``."""
        return pizza_names_df.select("pizza_id", self.pizza_price().alias("price"))


def _parse_amount(text: str) -> int | Decimal:
    if not re.fullmatch(r"[0-9]{1,9}(\.[0-9]{1,2})?", text):
        raise ValueError(f"{text!r} is not an amount of dollars and cents")
    return Decimal(text) if "." in text else int(text)


# The service's list prices and its courier rate.
STANDARD_TARIFF = Tariff(
    pizza_prices={"Meatlovers": 12, "Vegetarian": 10},
    extra_price=1,
    rate_per_km=Decimal("0.30"),
)
