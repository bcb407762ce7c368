"""Shipment business rules: pricing, planned transit days and status flags."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelvault.functions.lookups import map_lookup

# Status keys referenced by the business rules.
DELIVERED = 6
DELIVERY_FAILED = 7
RETURNED = 8
LOST = 9
DAMAGED = 10

# Statuses that have a delivery date. These differ from the terminal statuses: a lost parcel is
# terminal but has no delivery date.
ARRIVED_STATUSES = (DELIVERED, DELIVERY_FAILED, RETURNED, DAMAGED)


@dataclass(frozen=True)
class ServiceTerms:
    """Surcharge, planned transit days and insurance cover for a service level."""

    surcharge: Decimal | int
    planned_days: int
    insured: bool = False


@dataclass(frozen=True)
class Tariff:
    """A price list in US dollars. ``other_services`` covers unknown and null service keys."""

    base_fee: Decimal
    per_kg: Decimal
    per_km: Decimal
    insurance_rate: Decimal
    services: Mapping[int, ServiceTerms]
    other_services: ServiceTerms

    def term(
        self, service_key: Column, getter: Callable[[ServiceTerms], object]
    ) -> Column:
        """Look up the service term selected by ``getter`` for each row's service key."""
        values_by_service = {key: getter(terms) for key, terms in self.services.items()}
        return map_lookup(service_key, values_by_service, getter(self.other_services))


# The network's default price list. Service terms are keyed by service_type_key.
STANDARD_TARIFF = Tariff(
    base_fee=Decimal("3.50"),
    per_kg=Decimal("1.20"),
    per_km=Decimal("0.005"),
    insurance_rate=Decimal("0.02"),
    services={
        1: ServiceTerms(surcharge=0, planned_days=5),  # standard
        2: ServiceTerms(surcharge=8, planned_days=2),  # express
        3: ServiceTerms(surcharge=15, planned_days=1, insured=True),  # overnight
        4: ServiceTerms(surcharge=25, planned_days=0, insured=True),  # same day
        5: ServiceTerms(surcharge=0, planned_days=5),  # economy
        6: ServiceTerms(surcharge=5, planned_days=2, insured=True),  # priority
        7: ServiceTerms(surcharge=50, planned_days=7),  # freight
        8: ServiceTerms(surcharge=12, planned_days=14),  # international
        9: ServiceTerms(surcharge=0, planned_days=3),  # letter
        10: ServiceTerms(surcharge=3, planned_days=3),  # certified
    },
    other_services=ServiceTerms(surcharge=0, planned_days=3),
)


def _to_decimal(value: Column) -> Column:
    """Cast a double to decimal, raising an error on overflow instead of returning a null price.
    One price in ten ends in half a cent, which floating-point arithmetic could round either way.
    """
    overflow_error = F.raise_error(
        F.concat(F.lit("Too large to price: "), value.cast("string"))
    )
    return F.when(F.abs(value) >= 1e18, overflow_error).otherwise(
        value.cast("decimal(30,12)")
    )


def _round_to_cents(amount: Column) -> Column:
    return F.round(amount, 2).cast("double")


def to_money(amount: Column) -> Column:
    """Cast an amount to ``decimal(18,2)``, rounding half away from zero."""
    return amount.cast("decimal(18,2)")


def shipping_cost(
    weight_kg: Column,
    distance_km: Column,
    service_key: Column,
    tariff: Tariff = STANDARD_TARIFF,
) -> Column:
    """Sum the base, weight, distance and service charges. Null if weight or distance is null."""
    variable_fee = (
        _to_decimal(weight_kg) * tariff.per_kg
        + _to_decimal(distance_km) * tariff.per_km
    )
    surcharge = tariff.term(service_key, lambda terms: terms.surcharge)
    return _round_to_cents(variable_fee + (surcharge + tariff.base_fee))


def insurance_cost(
    declared_value: Column, service_key: Column, tariff: Tariff = STANDARD_TARIFF
) -> Column:
    """Return the declared value times the insurance rate for insured services, otherwise 0."""
    premium = _round_to_cents(_to_decimal(declared_value) * tariff.insurance_rate)
    return F.when(
        tariff.term(service_key, lambda terms: terms.insured), premium
    ).otherwise(0.0)


def planned_transit_days(
    service_key: Column, tariff: Tariff = STANDARD_TARIFF
) -> Column:
    """Return the planned transit days for the service."""
    return tariff.term(service_key, lambda terms: terms.planned_days)


def pricing_columns(tariff: Tariff = STANDARD_TARIFF) -> dict[str, Column]:
    """Return the three tariff-derived fact columns. Input must use the fact's column names."""
    service_key = F.col("service_type_key")
    weight = F.col("weight_kg")
    distance = F.col("distance_km")
    return {
        "shipping_cost_usd": shipping_cost(weight, distance, service_key, tariff),
        "insurance_cost_usd": insurance_cost(
            F.col("declared_value_usd"), service_key, tariff
        ),
        "transit_days_planned": planned_transit_days(service_key, tariff),
    }


def has_arrived(status_key: Column) -> Column:
    """Check whether a shipment in this status has a delivery date."""
    return status_key.isin(*ARRIVED_STATUSES)


def status_flags(status_key: Column) -> dict[str, Column]:
    """Return the fact table's three status flags. They are false, not null, for a null status."""
    return {
        "is_return": status_key.eqNullSafe(RETURNED),
        "is_damaged": status_key.eqNullSafe(DAMAGED),
        "is_lost": status_key.eqNullSafe(LOST),
    }
