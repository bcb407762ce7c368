"""Seed data for the four code dimensions of the sample star schema. All values are fictional.

Values follow each table's declared column order. Status and service keys match those used by the
tariff, and a service includes insurance if the tariff charges for it.
"""

from pyspark.sql import DataFrame, SparkSession

from parcelvault.functions.frames import create_literal_df
from parcelvault.model.star import (
    DIM_CARRIER,
    DIM_PACKAGE_TYPE,
    DIM_SERVICE_TYPE,
    DIM_STATUS,
)
from parcelvault.model.tables import TableSpec
from parcelvault.sources.schema import conform_to_schema

SEED_ROWS = {
    DIM_STATUS: (
        (1, "BOOKED", "Booking received", "Not yet moving", False, 1),
        (2, "COLLECTED", "Collected", "Not yet moving", False, 2),
        (3, "DEPOT", "In a depot", "Under way", False, 3),
        (4, "TRUNK", "Between depots", "Under way", False, 4),
        (5, "VAN", "On the van", "Under way", False, 5),
        (6, "DELIVERED", "Delivered", "Finished", True, 6),
        (7, "NOTHOME", "Delivery attempt failed", "Trouble", False, 7),
        (8, "BACK", "Back with the sender", "Finished", True, 8),
        (9, "MISSING", "Lost on the way", "Trouble", True, 9),
        (10, "HARMED", "Damaged on the way", "Trouble", False, 10),
        (11, "CUSTOMS", "Waiting for clearance", "Trouble", False, 11),
        (12, "DIVERTED", "Sent to a new address", "Under way", False, 12),
    ),
    DIM_CARRIER: (
        (1, "SPOKE", "Spoke & Satchel", "Cargo bicycle", "Tallow Quay", 85, 4.9),
        (2, "NIGHTOWL", "Night Owl Railbox", "Rail", "Signal Junction", 312, 3.2),
        (3, "PUFFIN", "Puffin Island Ferries", "Ferry", "Skerry Sound", 14, 2.8),
        (
            4,
            "HEDGEROW",
            "Hedgerow Drivers' Guild",
            "Cooperative",
            "Nether Stile",
            1730,
            4.6,
        ),
        (5, "KESTREL", "Kestrel Drop", "Drone", "Updraft Mesa", 560, 2.4),
        (6, "DYNAMO", "Dynamo Doorstep", "Electric van", "Coil Harbour", 7400, 3.5),
        (7, "TOWPATH", "Towpath Barges", "Ferry", "Three Locks", 37, 3.0),
        (
            8,
            "CRANK",
            "Crank Brothers & Sisters",
            "Cargo bicycle",
            "Cobble Hill",
            240,
            4.7,
        ),
        (9, "SLEEPER", "Sleeper Wagon Works", "Rail", "Ballast Cross", 129, 1.9),
        (10, "HUM", "Quiet Hum Deliveries", "Electric van", "Amperley", 3150, 3.3),
    ),
    DIM_SERVICE_TYPE: (
        (
            1,
            "GROUND",
            "Everyday Ground",
            "Within a week",
            21.0,
            105.0,
            True,
            False,
            False,
        ),
        (2, "SWIFT", "Swift Two-Day", "Two days", 21.0, 105.0, True, False, True),
        (3, "DAWN", "There by Dawn", "Next morning", 9.0, 64.0, True, True, False),
        (4, "TODAY", "There Today", "Within hours", 45.0, 210.0, False, True, True),
        (5, "SAVER", "Slow Saver", "Within a week", 7.5, 52.0, True, False, False),
        (6, "FRONT", "Front of the Queue", "Two days", 16.0, 88.0, True, True, True),
        (7, "HEAVY", "Heavy Goods", "A week", 1250.0, 420.0, False, False, True),
        (8, "WORLD", "Worldwide", "A fortnight", 11.0, 90.0, False, False, True),
        (9, "PAPER", "Paper Post", "Three days", 0.75, 26.0, True, False, False),
        (10, "PROOF", "Post with Proof", "Three days", 0.25, 26.0, True, False, True),
    ),
    DIM_PACKAGE_TYPE: (
        (1, "HAMPER", "Wicker Hamper", "Food", 9.5, "47x31x23", False, True),
        (2, "BIKEBOX", "Bicycle Carton", "Bulky", 27.0, "178x24x96", False, False),
        (3, "BOTTLES", "Six-bottle Cradle", "Food", 11.0, "29x20x37", True, False),
        (4, "SEEDS", "Seed Packet", "Garden", 0.15, "12x8x1", False, False),
        (5, "WARDROBE", "Hanging Wardrobe", "Bulky", 17.0, "51x51x122", False, False),
        (6, "RECORD", "Record Folder", "Media", 1.8, "34x34x3", True, False),
        (7, "SAPLING", "Sapling Sleeve", "Garden", 6.5, "19x19x145", True, True),
        (8, "SACK", "Jute Sack", "Garden", 38.0, "92x57x27", False, False),
        (9, "BOOKWRAP", "Book Wrap", "Media", 2.6, "28x21x7", False, False),
        (10, "BARREL", "Steel Barrel", "Bulky", 215.0, "59x59x88", False, False),
    ),
}


def build_seed_dimension(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Build the status, carrier, service type or package type dimension from its seed rows."""
    return conform_to_schema(
        create_literal_df(spark, SEED_ROWS[spec], spec.columns), spec
    )
