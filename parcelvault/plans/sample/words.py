"""Fictional places and names used to generate sample addresses and customers."""

from typing import NamedTuple


class City(NamedTuple):
    city: str
    state_province: str
    region: str
    latitude: float
    longitude: float


CITIES = (
    City("Alderwick", "VT", "Northeast", 44.12, -72.58),
    City("Ashmere Falls", "OR", "West", 44.31, -121.42),
    City("Brackenport", "ME", "Northeast", 44.53, -68.91),
    City("Briarholt", "KY", "South", 37.62, -85.14),
    City("Cinder Bluff", "NM", "West", 34.48, -106.27),
    City("Copperlode", "MT", "West", 46.21, -111.83),
    City("Dunmarrow", "IA", "Midwest", 42.07, -93.16),
    City("Eastwyn", "CT", "Northeast", 41.64, -72.33),
    City("Elkhollow", "WY", "West", 43.18, -108.05),
    City("Fennel Grove", "GA", "South", 32.41, -83.29),
    City("Foxbarrow", "WI", "Midwest", 44.76, -89.72),
    City("Glimmerton", "NV", "West", 39.24, -116.68),
    City("Harrowfen", "LA", "South", 31.09, -92.37),
    City("Heron Landing", "SC", "South", 33.57, -80.46),
    City("Ironvale", "PA", "Northeast", 40.88, -77.95),
    City("Juniper Reach", "UT", "West", 38.92, -111.54),
    City("Kestrel Point", "MI", "Midwest", 44.35, -85.01),
    City("Larkmoor", "KS", "Midwest", 38.46, -98.23),
    City("Marlowe Springs", "AR", "South", 35.13, -92.79),
    City("Nettlefield", "NE", "Midwest", 41.29, -99.61),
    City("Oxbow Crossing", "MS", "South", 32.84, -89.88),
    City("Pebblemouth", "NC", "South", 35.38, -77.52),
    City("Quarry Hollow", "NH", "Northeast", 43.71, -71.49),
    City("Redwillow", "OK", "South", 35.66, -98.04),
    City("Saltgrass", "TX", "South", 30.95, -100.36),
    City("Thistledown", "ID", "West", 43.82, -114.77),
    City("Umberlake", "MN", "Midwest", 46.59, -94.44),
    City("Vesperton", "NY", "Northeast", 42.73, -75.67),
    City("Wrenhaven", "IN", "Midwest", 40.26, -86.59),
    City("Yarrow Bend", "CO", "West", 38.67, -105.31),
)

STREETS = (
    "Anvil Row",
    "Barley Close",
    "Beacon Parade",
    "Cobbler Lane",
    "Dovecote Drive",
    "Ferry Approach",
    "Foundry Street",
    "Granary Walk",
    "Heather Rise",
    "Kiln Road",
    "Lantern Court",
    "Millrace Avenue",
    "Orchard Terrace",
    "Pewter Street",
    "Ropewalk Road",
    "Saddler Way",
    "Tannery Lane",
    "Tollgate Boulevard",
    "Weaver Crescent",
    "Windlass Place",
)

FIRST_NAMES = (
    "Adela Anouk Bastian Bruna Caspar Dalia Emeric Farah Gideon Halima Idris Ilse Joaquin Kaito "
    "Leonie Lorcan Mirela Nadir Odile Osric Priya Quentin Rosalind Soren Tamsin Ulla Vikram Wren "
    "Yara Zoltan"
).split()

LAST_NAMES = (
    "Ashgrove Bellwether Brightwell Coldharbour Cranmere Dunwoody Eversleigh Fairbrook Foxhollow "
    "Galloran Hartwick Hollowell Ironside Jessamy Kettleby Larkspur Marchbank Nethercott Oakhurst "
    "Pennywell Quillon Ravensworth Silverthorn Stonebridge Thackwell Underhay Vantreese Whitlow "
    "Yarborough Zellwick"
).split()

COMPANIES = (
    "Amberline Ceramics",
    "Bramble & Finch Books",
    "Cloudberry Outfitters",
    "Driftwood Instruments",
    "Evenkeel Marine Parts",
    "Hearthstone Teas",
    "Lumenfold Lighting",
    "Mossgate Seeds",
    "Tinderbox Toys",
    "Wayfarer Textiles",
)

EMAIL_DOMAIN = "parcelpost.example"
