"""Schema definitions for all input tables.

Column names are the export headers in snake case. Exports contain dirty data, so nearly every column
is a string and is only parsed as a number or timestamp by the rule that needs it.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LINEAGE_TYPES = {
    "source_file": StringType(),
    "file_date": TimestampNTZType(),
    "row_no": LongType(),
}
# Date and time formats used by the exports, keyed by a regex on "table.column". The first match applies.
_DATE_FORMATS = {
    r"contacts\.marca_.*": "%d/%m/%Y %H:%M",
    r"(roster|lookup_lists)\.fecha.*": "%d/%m/%Y",
    r"sale_feeds\.fecha": "%Y-%m-%d",
    r"sale_feeds\.hora": "%H:%M:%S",
    r"surveys\.updatedat": "%Y-%m-%dT%H:%M:%S.000Z",
    r".*\.(fecha_.*|.*_date|.*interval)": "%Y-%m-%d %H:%M:%S",
}
# Name of the map column that stores, as strings, the measures without a dedicated column.
MEASURES = "exported measures"


@dataclass(frozen=True)
class Input:
    """The schema definition of one input table.

    Attributes:
        name: The table name. Its data is stored in ``<name>.parquet``.
        layout: The exported column names, separated by whitespace. Those marked with ``*`` are required
            in every file or table; the rest are optional and read as null when missing.
        stamped: Metadata columns added by the loader, with their types. These are also required in a table.
        types: Type overrides for exported columns that do not use ``default_type``.
        default_type: The type of all other exported columns. If it is numeric, the table holds
            measures, and undeclared numeric columns are kept as additional measures.
    """

    name: str
    layout: str
    stamped: Mapping[str, DataType] = field(default_factory=_LINEAGE_TYPES.copy)
    types: Mapping[str, DataType] = field(default_factory=dict)
    default_type: DataType = StringType()

    @property
    def holds_measures(self) -> bool:
        return isinstance(self.default_type, NumericType)

    @property
    def exported(self) -> tuple[str, ...]:
        return tuple(name.rstrip("*") for name in self.layout.split())

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(
            name.rstrip("*") for name in self.layout.split() if name.endswith("*")
        )

    @property
    def date_layouts(self) -> dict[str, str]:
        """The ``strftime`` format of each date or time column."""
        return {
            name: date_format
            for pattern, date_format in reversed(_DATE_FORMATS.items())
            for name in self.exported
            if re.fullmatch(pattern, f"{self.name}.{name}")
        }

    @property
    def schema(self) -> StructType:
        column_types = {
            name: self.types.get(name, self.default_type) for name in self.exported
        } | dict(self.stamped)
        return StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )


CONTACTS = Input(
    "contacts",
    """
    id_de_contacto* canal* cola* perfil_de_enrutamiento agente* marca_de_tiempo_de_inicio*
    marca_de_tiempo_en_cola* marca_de_tiempo_de_conexion_a_agente* marca_de_tiempo_de_desconexion*
    marca_de_tiempo_de_inicio_de_acw* marca_de_tiempo_de_fin_de_acw* marca_temporal_programada
    metodo_de_iniciacion id_de_flujo_del_primer_contacto id_de_contacto_inicial id_del_contacto_anterior
    id_de_contacto_siguiente duracion_del_contacto duracion_de_la_interaccion_del_agente numero_de_esperas
    numero_de_telefono_del_cliente numero_de_telefono_del_sistema motivo_de_la_desconexion subtipo_de_canal
    direccion_de_contacto asunto_del_correo_electronico direccion_de_correo_electronico_del_sistema
    direccion_de_correo_electronico_del_cliente
    """,
)

CASES = Input(
    "crm_cases",
    """
    radicado* producto* tipo* subtipo* id_llamada_de_contacto* fecha_de_inicio* fecha_fin*
    fecha_ultimo_cambio se_resolvio_el_contacto* motivo_no_fcr* tipo_de_llamada skill canal_de_atencion
    numero_documento_del_cliente nombre_asesor ofrecimiento_efectivo en_dias sla_dias valor_puntos
    valor_dinero nombre_aliado* estado tipo_pri numero_cuenta es_cliente_app nombre_cliente
    nombre_de_agente_asignado_al_caso monto_minimo estado_gestion numero_pedido devolucion
    contacto_de_cliente no_ticket promesa_de_venta motivo_no_aceptacion metodo_de_aprobacion_de_validacion
    codigo_de_validacion
    """,
)

COMMENTS = Input(
    "case_comments",
    "radicado* comentario* solucion* fecha_comentario* numero_pedido* fecha_ultimo_cambio* nombre_ultimo_cambio*",
    stamped={},
)

AGENT_INTERVALS = Input(
    "agent_intervals",
    """
    agent* startinterval* endinterval* agent_idle_time* agent_on_contact_time* agent_incoming_connecting_time*
    agent_outbound_connecting_time* contacts_missed* almuerzo_time descanso_time capacitacion_time
    back_office_time bano_time coaching_time average_agent_api_connecting_time*
    average_agent_callback_connecting_time* average_agent_incoming_connecting_time*
    average_agent_outbound_connecting_time agent_answer_rate online_time nonproductive_time occupancy
    """,
    types=dict.fromkeys(("agent", "startinterval", "endinterval"), StringType()),
    default_type=DoubleType(),
)

QUEUE_INTERVALS = Input(
    "queue_intervals",
    """
    channel* queue* agent* startinterval* endinterval* contacts_answered_in_20_seconds*
    contacts_answered_in_180_seconds* contacts_handled* contacts_queued* contacts_abandoned
    """,
    types=dict.fromkeys(
        ("channel", "queue", "agent", "startinterval", "endinterval"), StringType()
    ),
    default_type=LongType(),
)

SURVEYS = Input(
    "surveys",
    "sessionid* agentname* queue* updatedat documenttype question0 question1 question2 question3 question4 question5",
    stamped={"questionnaire": IntegerType(), **_LINEAGE_TYPES},
)


def _feed_table(layout: str) -> Input:
    """Define a sales feed table. All four feeds share one table, and each row populates only its own feed's columns."""
    return Input("sale_feeds", layout, stamped={"feed": StringType(), **_LINEAGE_TYPES})


FEEDS = {
    "vouchers": _feed_table("supplier* order_id* order_date* numero_documento* puntos"),
    "insurance": _feed_table(
        "fecha_homologada* nro_documento* puntos_redimidos* pagado_dinero* puntos_red_dinero*"
    ),
    "ecommerce": _feed_table("""
        order_code* order_sequence* creation_date* client_document* client_name* client_last_name*
        quantity_sku* total_value* shipping_value* sku_total_price* sla_type* courrier*
        estimate_delivery_date* payment_value*
        """),
    "travel": _feed_table(
        "fecha* hora* agencia* estado* servicios* tipo* total_dinero* numero_de_documento_del_titular*"
    ),
}
SALES = _feed_table(" ".join(feed.layout for feed in FEEDS.values()))

ROSTER = Input(
    "roster",
    """
    identificacion id_workday id_nice nombre posicion unidad_de_negocio genero condicion grupo_wave site
    correo_corporativo vista_360 fecha_de_nacimiento fecha_de_contratacion fecha_inicio_servicio fecha_retiro
    jefe_inmediato lider servicio servicio_factura estado hoja
    """,
    stamped={"sheet_date": DateType(), **_LINEAGE_TYPES},
)

TAXONOMY_SHEETS = Input(
    "taxonomy_sheets",
    "cells*",
    stamped={"folder": StringType(), **_LINEAGE_TYPES},
    types={"cells": ArrayType(StringType())},
)

SKILLS = Input(
    "skills",
    "id_skill servicio canal_habilitado* colas_que_contiene* nombre_perfil_enrutamiento servicio_fsct",
    stamped={"row_no": LongType()},
    types={"id_skill": LongType()},
)

LOOKUP_LISTS = Input(
    "lookup_lists",
    "fecha atributo aplica_ocupacion auxiliares",
    stamped={"list_name": StringType(), "row_no": LongType()},
)

EXPORT_FILES = Input(
    "export_files",
    "file_path* content*",
    stamped={"file_date": TimestampNTZType()},
    types={"content": BinaryType()},
)
