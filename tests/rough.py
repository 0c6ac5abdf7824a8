"""Generate dirty test data by injecting nulls, malformed values and hot keys into a copy of the sample tables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INPUTS

_CUSTOMER = "5550001111"
_CONTACT = "aaaa-0000"
_CASE = "202401-1"
# Column name -> (hot key, fraction of rows to overwrite with it).
_HOT_KEYS = {
    "id_de_contacto": (_CONTACT, 0.1),
    "id_del_contacto_anterior": (_CONTACT, 0.1),
    "id_llamada_de_contacto": (_CONTACT, 0.1),
    "sessionid": (_CONTACT, 0.1),
    "radicado": (_CASE, 0.1),
    "numero_de_telefono_del_cliente": ("+9990000000100", 0.3),
    "numero_documento_del_cliente": (_CUSTOMER, 0.3),
    "numero_documento": (_CUSTOMER, 0.3),
    "nro_documento": (_CUSTOMER, 0.3),
    "client_document": (_CUSTOMER, 0.3),
    "numero_de_documento_del_titular": (_CUSTOMER, 0.3),
}
_DIRTY_VALUES = [
    *[None] * 12,
    *(
        "",
        " ",
        "-",
        "\t- ",
        "NaN",
        "1e3",
        "-0.5",
        "+7.005",
        "0.015",
        "straße Æon-øst",
        "a\u0301b_c d'e 3er",
    ),
    *(
        "31/02/2024 10:00",
        "10/3/2024 2:30",
        "13/1/2024",
        "2024-03-10T02:30Z",
        "2024-02-30",
        "2024-01-05 23:59:59.999999+14:00",
    ),
]


def write_dirty_copy(source: str, target: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    for name, table_spec in INPUTS.items():
        table = pq.read_table(Path(source) / f"{name}.parquet")
        if name != "export_files":
            for column in table_spec.exported:
                field = table.field(column)
                values = pa.array(
                    [
                        _perturb_value(rng, field, value)
                        for value in table[column].to_pylist()
                    ],
                    field.type,
                )
                table = table.set_column(
                    table.schema.get_field_index(column), field, values
                )
        pq.write_table(
            table.take(rng.sample(range(len(table)), len(table))),
            target / f"{name}.parquet",
        )
    return str(target)


def _perturb_value(rng: random.Random, field: pa.Field, value: object) -> object:
    hot_value, hot_fraction = _HOT_KEYS.get(field.name, (None, 0))
    if rng.random() < hot_fraction:
        return hot_value
    if field.type == pa.string():
        return rng.choice(_DIRTY_VALUES) if rng.random() < 0.03 else value
    if field.type == pa.float64():
        return rng.choice([None, float("nan"), -1.0]) if rng.random() < 0.02 else value
    return None if field.type == pa.int64() and rng.random() < 0.02 else value
