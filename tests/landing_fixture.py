"""A tiny hand-built landing folder with the edge cases of the load.

All names, codes and values are made up for the tests.
"""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq

T0 = datetime.datetime(2021, 2, 5, 6, 0, 0)
LATE = datetime.datetime(2022, 6, 1, 9, 30, 0)

EXP_COLUMNS = [
    "CO_ANO", "CO_MES", "CO_NCM", "CO_UNID", "CO_PAIS", "SG_UF_NCM", "CO_VIA", "CO_URF",
    "QT_ESTAT", "KG_LIQUIDO", "VL_FOB", "DT_CARGA",
]

# (year, month, ncm, country, state, value, kg, landed)
EXPORTS = [
    (2020, 1, 9011110, 160, "SP", "100", 10, T0),
    (2020, 1, 9011110, 160, "SP", "200", 10, T0),  # repeated key
    (2020, 2, 12019000, 160, "MG", "100", 5, T0),
    (2020, 3, 9011110, 573, "SP", "250", 5, T0),
    (2020, 3, 12019000, 574, "PA", "250", 5, T0),
    (2020, 4, 26011100, 249, "PA", "100", 0, T0),
    (2020, 5, 77000000, 63, "SP", None, 1, T0),  # NULL value
    (2020, 5, 9011110, 160, None, "5000", 1, T0),  # NULL key
    (2020, 5, 9011110, 160, "NA", "7000", 1, T0),  # null token key
    (2020, 6, 9011110, 160, "sp", "10", 1, T0),  # lower-case state is its own code
    (2022, 1, 9011110, 160, "SP", "50", 1, T0),
    (2022, 1, 9011110, 63, "SP", "50", 1, T0),
    (2022, 2, 9011110, 63, "SP", "", 1, LATE),  # late revision, empty value
    (2023, 1, 9011110, 998, "SP", "30", 1, LATE),
    (2023, 1, 9011110, 999, "SP", "30", 1, LATE),
    (2023, 1, 9011110, 160, "SP", "40", 1, LATE),
]
IMPORTS = [
    (2020, 1, 9011110, 160, "SP", "120", 1, T0),
    (2020, 7, 99999999, 999, "ZZ", "70", 1, T0),
    (2021, 3, 12019000, 249, "SP", "40", 1, T0),
    (2021, 3, 12019000, 249, "SP", "40", 1, T0),  # exact repeat
]


def _flow_table(rows, imports: bool) -> pa.Table:
    cols = {c: [] for c in EXP_COLUMNS}
    if imports:
        cols = {**{c: [] for c in EXP_COLUMNS[:-1]}, "VL_FRETE": [], "VL_SEGURO": [], "DT_CARGA": []}
    for y, m, ncm, pais, uf, v, kg, t in rows:
        cols["CO_ANO"].append(y)
        cols["CO_MES"].append(m)
        cols["CO_NCM"].append(ncm)
        cols["CO_UNID"].append(10)
        cols["CO_PAIS"].append(pais)
        cols["SG_UF_NCM"].append(uf)
        cols["CO_VIA"].append(1 + m % 3)
        cols["CO_URF"].append(817600)
        cols["QT_ESTAT"].append(1)
        cols["KG_LIQUIDO"].append(kg)
        cols["VL_FOB"].append(v)
        cols["DT_CARGA"].append(t)
        if imports:
            cols["VL_FRETE"].append("5")
            cols["VL_SEGURO"].append(None)
    types = {c: pa.int64() for c in cols}
    for c in ("SG_UF_NCM", "VL_FOB", "VL_FRETE", "VL_SEGURO"):
        types[c] = pa.string()
    types["DT_CARGA"] = pa.timestamp("us")
    return pa.table({c: pa.array(v, type=types[c]) for c, v in cols.items()})


def write_landing(folder: str, exports=EXPORTS, imports=IMPORTS) -> str:
    """Write the made-up landing tables as Parquet files into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(_flow_table(exports, False), f"{folder}/exp_ncm.parquet")
    pq.write_table(_flow_table(imports, True), f"{folder}/imp_ncm.parquet")
    pq.write_table(
        pa.table(
            {
                "CO_PAIS": pa.array([63, 160, 249, 573, 574], pa.int64()),
                "CO_PAIS_ISON3": ["032", "156", "840", "528", "528"],
                "CO_PAIS_ISOA3": ["ARG", "CHN", "USA", "NLD", "NLD"],
                "NO_PAIS": ["Argentina", "China", "Estados Unidos", "Países Baixos (Holanda)", "Holanda"],
                "NO_PAIS_ING": ["Argentina", "China", "United States", "Netherlands", None],
                "NO_PAIS_ESP": ["Argentina", "China", "Estados Unidos", "Países Bajos", "Holanda"],
            }
        ),
        f"{folder}/pais.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "SG_UF": ["SP", "MG", "PA"],
                "NO_UF": ["São Paulo", "Minas Gerais", " Pará"],
                "NO_REGIAO": ["Sudeste", "Sudeste", None],
                "CO_UF": pa.array([35, 31, 15], pa.int64()),
            }
        ),
        f"{folder}/uf.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "CO_NCM": pa.array([9011110, 12019000, 26011100, 77000000], pa.int64()),
                "CO_UNID": pa.array([10, 10, 10, 10], pa.int64()),
                "CO_SH6": pa.array([90111, 120190, 260111, None], pa.int64()),
                "CO_PPE": pa.array([1, 1, 1, 1], pa.int64()),
                "CO_PPI": pa.array([1, 1, 1, 1], pa.int64()),
                "CO_FAT_AGREG": ["01", "02", "03", "01"],
                "NO_NCM_POR": ["Café", "Soja", "Minério", "Reservado"],
                "NO_NCM_ING": ['Coffee "green"', "Soy", "Ore", "Reserved"],
                "NO_NCM_ESP": ["Café", "Soja", "Mineral", "Reservado"],
            }
        ),
        f"{folder}/ncm.parquet",
    )
    sh = {
        "CO_SH6": pa.array([90111, 120190], pa.int64()),
        "NO_SH6_POR": ["Café verde , não torrado", "Soja; triturada, a granel"],
        "NO_SH6_ING": ["Green coffee, unroasted", " Soybeans "],
        "NO_SH6_ESP": ["Café verde", "Soja"],
        "CO_SH4": pa.array([901, 1201], pa.int64()),
        "NO_SH4_POR": ["Café", "Soja"],
        "NO_SH4_ING": ["Coffee", "Soy"],
        "NO_SH4_ESP": ["Café", "Soja"],
        "CO_SH2": pa.array([9, 12], pa.int64()),
        "NO_SH2_POR": ["Capítulo nove", "Capítulo doze"],
        "NO_SH2_ING": ["Chapter nine", "Chapter twelve"],
        "NO_SH2_ESP": ["Capítulo nueve", "Capítulo doce"],
        "CO_NCM_SECROM": ["II", "II"],
        "NO_SEC_POR": ["Seção II", "Seção II"],
        "NO_SEC_ING": ["Section II", "Section II"],
    }
    pq.write_table(pa.table(sh), f"{folder}/ncm_sh.parquet")
    pq.write_table(
        pa.table(
            {
                "co_sh2": pa.array([9, 12], pa.int64()),
                "no_sh2_curto_por": ["Café e chá", "Oleaginosas"],
                "no_sh2_curto_ing": ["Coffee and tea", None],
            }
        ),
        f"{folder}/sh2_labels.parquet",
    )
    return folder
