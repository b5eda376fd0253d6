"""OMOP concept ids written by the conversion, and the source codes that map to them."""

NO_CONCEPT = 0

# Domain concepts, which identify the table that an edge's fact id references.
DRUG_DOMAIN = 13
CONDITION_DOMAIN = 19
OBSERVATION_DOMAIN = 27

# Fact relationships, each with its reverse.
DRUG_TO_EVENT = 45754811
EVENT_TO_DRUG = 45754810
DRUG_TO_INDICATION = 44818734
INDICATION_TO_DRUG = 44818832

# Type concepts, which record a fact's provenance.
CONDITION_TYPE = 45905770
DEATH_TYPE = 38003566
DRUG_TYPE = 44787730
MEASUREMENT_TYPE = 44818704
OBSERVATION_TYPE = 44814721

# Qualifier concepts, which distinguish the two kinds of observation.
ADVERSE_EVENT = 44788367
PATIENT_OUTCOME = 44803440

BODY_WEIGHT = 3025315

# Sex codes: female, male, unknown, not specified.
GENDERS = {"F": 8532, "M": 8507, "UNK": 8551, "NS": 8521}

# Outcome codes: death, life-threatening, hospitalization, disability, congenital anomaly, required
# intervention, other serious outcome.
OUTCOMES = {
    "DE": 4306655,
    "LT": 40483553,
    "HO": 8715,
    "DS": 37420519,
    "CA": 4029540,
    "RI": 4191370,
    "OT": 9177,
}

# Weight unit codes: pounds, kilograms, grams.
WEIGHT_UNITS = {"LBS": 8739, "KG": 9529, "GMS": 8504}

# Routes of administration, each with its exact spellings in reports, including misspellings.
ROUTE_SPELLINGS = {
    4023156: ("Auricular (otic)", "INTRA-AURAL"),
    4181897: ("Buccal", "BUCCAL"),
    4263689: ("Cutaneous", "CUTANEOUS"),
    4163765: ("Dental", "DENTAL"),
    4186831: ("Endocervical", "ENDOCERVICAL"),
    4186832: ("Endotracheal", "ENDOTRACHEAL"),
    4225555: ("Epidural", "EPIDURAL"),
    4186833: ("EXTRA-AMNIOTIC",),
    4186834: ("GASTROSTOMY TUBE",),
    4228125: ("Hemodialysis", "HEMODIALYSIS"),
    4011083: ("INHALATION", "Respiratory (inhalation)"),
    4163767: ("Intra-amniotic", "INTRA-AMNIOTIC"),
    4240824: ("Intra-arterial", "INTRA-ARTERIAL"),
    4006860: ("Intra-articular", "INTRA-ARTICULAR"),
    4163768: ("INTRA-BURSAL",),
    4269621: ("Intra-uterine", "INTRAUTERINE"),
    4156705: ("Intracardiac", "INTRACARDIAC"),
    4157757: ("Intracavernous", "INTRACAVERNOSA"),
    4186835: ("Intracervical", "INTRA-CERVICAL"),
    4186836: ("Intracoronary", "INTRACORONARY"),
    4156706: ("Intradermal", "INTRADERMAL"),
    4163769: ("Intradiscal (intraspinal)", "INTRADISCAL"),
    4157758: ("Intralesional",),
    4157759: ("Intralymphatic", "INTRALYMPHATIC"),
    4302612: ("Intramuscular", "INTRAMUSCULAR"),
    4157760: ("Intraocular", "INTRAOCULAR"),
    4243022: ("Intraperitoneal", "INTRAPERITONEAL"),
    4156707: ("Intrapleural", "INTRAPLEURAL"),
    4217202: ("Intrathecal", "INTRATHECAL"),
    4112421: (
        "INTRAVENOUS",
        "Intravenous bolus",
        "INTRAVENOUS BOLUS",
        "Intravenous drip",
        "INTRAVENOUS DRIP",
        "Intravenous (not otherwise specified)",
    ),
    4222259: ("INTRAVENTRICULAR",),
    4186838: ("Intravesical", "INTRAVESICAL"),
    4302956: ("Iontophoresis", "IONTOPHORESIS"),
    4128792: ("Nasal", "NASAL"),
    4128794: ("Oral", "ORAL"),
    40491411: ("Parenteral", "PARENTERAL"),
    4156708: ("Periarticular", "PERIARTICULAR"),
    4157761: ("Perineural", "PERINEURAL"),
    4115462: ("Rectal", "RECTAL"),
    4163770: ("SUBCONJUNCTIVAL", "Sunconjunctival"),
    4139962: ("Subcutaneous", "SUBCUTANEOUS"),
    4292110: ("Sublingual", "SUBLINGUAL"),
    4231622: ("Topical", "TOPICAL"),
    4262099: ("Transdermal", "TRANSDERMAL"),
    4233974: ("Urethral", "URETHRAL"),
    4057765: ("Vaginal", "VAGINAL"),
}

ROUTES = {
    spelling: concept
    for concept, spellings in ROUTE_SPELLINGS.items()
    for spelling in spellings
}
