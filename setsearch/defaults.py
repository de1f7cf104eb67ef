"""Default settings, used when a settings table is missing from the input directory."""

# Maximum number of rows in a report.
REPORT_SIZE = 5_000

# Exchange rate in ISK per PLEX.
PLEX_RATE = 5_100_000

# (category, feed type id, report workbook)
CATEGORIES = [
    ("HeatSink", "49726", "Market HeatSinks"),
    ("MagStab", "49722", "Market MagStabs"),
    ("GyroStab", "49730", "Market GyroStabs"),
]

# Factors whose product is a category's base damage, or its base cycle time in milliseconds.
FACTOR_NAMES = {
    "damage": (
        "weapon",
        "charge",
        "hull",
        "size_skill",
        "aim_skill",
        "expert_skill",
        "hull_skill",
        "implant",
    ),
    "rof": ("weapon", "basic_skill", "speed_skill", "implant", "fitting"),
}
FACTORS = {
    ("HeatSink", "damage"): (3.6, 70.8, 2.0, 1.25, 1.15, 1.1, 1.25, 1.06),
    ("HeatSink", "rof"): (7875.0, 0.9, 0.8, 0.94, 0.85),
    ("MagStab", "damage"): (4.41, 70.8, 2.0, 1.25, 1.15, 1.1, 1.25, 1.06),
    ("MagStab", "rof"): (7875.0, 0.9, 0.8, 0.94, 0.85),
    ("GyroStab", "damage"): (3.234, 70.9, 2.0, 1.25, 1.15, 1.1, 1.375, 1.06),
    ("GyroStab", "rof"): (7875.0, 0.9, 0.8, 0.94, 0.85),
}
PROFILE_FACTORS = [
    (f"{category.lower()}_{kind}_{name}", category, kind, factor)
    for (category, kind), factors in FACTORS.items()
    for name, factor in zip(FACTOR_NAMES[kind], factors, strict=True)
]

# Default search tiers: (name, category, set size, min listing dps, max listing price, score floor, target score)
TIERS = [
    ("heat4_a", "HeatSink", 4, 23.0, 1_500_000_000, 3350, 3350),
    ("heat4_b", "HeatSink", 4, 24.0, 2_000_000_000, 3350, 3400),
    ("heat4_c", "HeatSink", 4, 25.0, 3_000_000_000, 3350, 3450),
    ("mag4_a", "MagStab", 4, 23.0, 1_000_000_000, 4100, 4100),
    ("mag4_b", "MagStab", 4, 24.0, 1_500_000_000, 4100, 4150),
    ("mag4_c", "MagStab", 4, 25.0, 3_000_000_000, 4100, 4200),
    ("mag3_a", "MagStab", 3, 24.0, 1_000_000_000, 3900, 3900),
    ("mag3_b", "MagStab", 3, 27.0, 2_000_000_000, 3900, 3950),
    ("mag3_c", "MagStab", 3, 28.0, 3_000_000_000, 3900, 4000),
    ("gyro4_a", "GyroStab", 4, 25.0, 1_000_000_000, 3350, 3350),
    ("gyro4_b", "GyroStab", 4, 26.0, 2_000_000_000, 3350, 3400),
    ("gyro4_c", "GyroStab", 4, 28.0, 5_000_000_000, 3350, 3450),
]

# Thresholds for inventory sets: (category, min weighted damage, min weighted rof, max set price)
INVENTORY_LIMITS = [
    ("HeatSink", 3.078, 33.0, None),
    ("MagStab", 3.085, 31.0, 3_000_000_000),
]
