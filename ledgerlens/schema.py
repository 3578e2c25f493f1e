"""Column roles of the monthly statement panel.

A statement panel has one row per customer statement: the customer key, the
statement date as text, a load sequence number and 175 measures. Measures
belong to families by name prefix (S_ spend, D_ delinquency, P_ payment,
B_ balance, R_ risk); ``S_2`` is the date, not a spend measure.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "customer_ID"
DATE = "S_2"
SEQ = "statement_id"
LABEL = "target"

# The 175 measure columns of the raw statement files, in file order.
MEASURES = """
P_2 P_3 P_4 B_1 B_2 B_3 B_4 B_5 B_6 B_7 B_8 B_9 B_10 B_11 B_12 B_13 B_14 B_15 B_16 B_17
B_18 B_19 B_20 B_21 B_22 B_23 B_24 B_25 B_26 B_28 B_29 B_30 B_31 B_32 B_33 B_36 B_37 B_38
B_39 B_40 B_41 B_42 D_39 D_41 D_42 D_43 D_44 D_45 D_46 D_47 D_48 D_49 D_50 D_51 D_52 D_53
D_54 D_55 D_56 D_58 D_59 D_60 D_61 D_62 D_63 D_64 D_65 D_66 D_68 D_69 D_70 D_71 D_72 D_73
D_74 D_75 D_76 D_77 D_78 D_79 D_80 D_81 D_82 D_83 D_84 D_86 D_87 D_91 D_92 D_94 D_96 D_102
D_103 D_104 D_105 D_106 D_107 D_108 D_110 D_111 D_112 D_113 D_114 D_115 D_116 D_117 D_118
D_119 D_120 D_121 D_122 D_123 D_124 D_125 D_126 D_127 D_128 D_129 D_130 D_131 D_132 D_133
D_134 D_135 D_136 D_138 D_140 D_141 D_142 D_144 D_145 R_1 R_2 R_3 R_4 R_5 R_6 R_7 R_8 R_9
R_10 R_11 R_12 R_13 R_14 R_15 R_16 R_17 R_19 R_20 R_21 R_22 R_24 R_26 R_27 S_3 S_5 S_6 S_7
S_8 S_9 S_11 S_12 S_13 S_15 S_16 S_18 S_19 S_20 S_22 S_23 S_24 S_25 S_26 S_27
""".split()

# Integer-coded categorical measures and text-coded categorical measures.
INT_CODES = ["B_30", "B_31", "B_38", "D_66", "D_68", "D_87", "D_114", "D_116", "D_117", "D_120", "D_126"]
TEXT_CODES = ["D_63", "D_64"]

# Categorical sets: CAT11 is the usual list; CAT12 adds the binary B_31.
CAT11 = ["B_30", "B_38", "D_63", "D_64", "D_66", "D_68", "D_114", "D_116", "D_117", "D_120", "D_126"]
CAT12 = CAT11[:1] + ["B_31"] + CAT11[1:]

FAMILIES = ["S_", "D_", "P_", "B_", "R_"]


def measure_type(name: str) -> T.DataType:
    if name in TEXT_CODES:
        return T.StringType()
    if name in INT_CODES:
        return T.IntegerType()
    return T.FloatType()


def statements_schema(measures: list[str] | None = None) -> T.StructType:
    """Declared schema of a raw statement file."""
    fields = [
        T.StructField(KEY, T.StringType(), True),
        T.StructField(DATE, T.StringType(), True),
        T.StructField(SEQ, T.LongType(), True),
    ]
    fields += [T.StructField(m, measure_type(m), True) for m in (measures or MEASURES)]
    return T.StructType(fields)


LABELS_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType(), True),
    T.StructField(LABEL, T.IntegerType(), True),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField(KEY, T.StringType(), True),
    T.StructField("prediction", T.DoubleType(), True),
])


def family_of(name: str) -> str | None:
    for prefix in FAMILIES:
        if name.startswith(prefix) and name != DATE:
            return prefix
    return None


def numeric_measures(measures: list[str], categoricals: list[str] = CAT12) -> list[str]:
    """Measures outside the categorical set, in their given order."""
    cats = set(categoricals)
    return [m for m in measures if m not in cats]
