"""Element types of the network: which layer rows they are, how they type nodes.

Device types are listed in precedence order: when several in-service devices
lie within the snapping tolerance of one node, the type listed later wins.
The type names, symbols and layer codes are the vocabulary of the map client
and the ERP, so they are kept exactly as the operators know them.
"""

from __future__ import annotations

from dataclasses import dataclass

# Snapping tolerance between a node and a device, and between a pipe and a
# break point, in metres of EPSG:25832.
TOLERANCE = 0.01

# Node types that do not stop a trace: plain junctions, vents and drains.
OPEN_TYPES = ("altro", "valvola sfiato", "valvola drenaggio")
PLAIN = "altro"
PIPE = "condotta"
BARRIER = "barriera"
SUBSTATION = "sottostazione utenza"
VALVE_TYPES = ("valvola zona", "valvola magliatura", "valvola sfiato", "valvola drenaggio")
CLOSING_VALVES = ("valvola zona", "valvola magliatura")
VENT_DRAIN = ("valvola sfiato", "valvola drenaggio")


@dataclass(frozen=True)
class DeviceType:
    tipo: str
    layer: str
    gtype_id: int | None
    id_tipologia: int | None
    simbolo: str


# Device types in precedence order 0..12: (type name, layer, gtype_id,
# id_tipologia, map symbol).  Installations are told apart by gtype_id alone.
DEVICE_TYPES: tuple[DeviceType, ...] = (
    DeviceType("valvola zona", "isolation_devices", None, 1, "vz"),
    DeviceType("valvola magliatura", "isolation_devices", None, 2, "vm"),
    DeviceType("valvola sfiato", "isolation_devices", None, 4, "vs"),
    DeviceType("valvola drenaggio", "isolation_devices", None, 5, "vd"),
    DeviceType("camera valvola", "network_components", 10, 4, "cv"),
    DeviceType("camera polivalente", "network_components", 10, 3, "cp"),
    DeviceType("camera baricentro", "network_components", 10, 1, "cb"),
    DeviceType("pozzetto valvola", "network_components", 20, 4, "pv"),
    DeviceType("pozzetto baricentro", "network_components", 20, 3, "pb"),
    DeviceType("pozzetto polivalente", "network_components", 20, 5, "pp"),
    DeviceType("sottostazione utenza", "service_points", None, 4, "su"),
    DeviceType("stazione di pompaggio", "installations", 20, None, "sp"),
    DeviceType("centrale", "installations", 10, None, "centrale"),
)

# All types of a map answer, in the order in which it lists them.
ELEMENT_TYPES = (PIPE, *(d.tipo for d in DEVICE_TYPES), BARRIER)
SYMBOL = {d.tipo: d.simbolo for d in DEVICE_TYPES}
SYMBOL[BARRIER] = "barr"
SYMBOL[PIPE] = ""


# Columns that hold an asset's code, in the layers and in the ERP tables.
ASSET_CODE = "codice_sap"
ERP_CODE = "sap_id"


@dataclass(frozen=True)
class LayerAttributes:
    """Attributes that the map shows for a layer's elements; those in ``erp`` come from ERP rows by asset code.

    An element is shown once for each of its ERP rows that meet ``erp_condition``,
    or once without ERP attributes if it has no ERP row at all.
    """

    own: tuple[str, ...] = ()
    erp: tuple[str, ...] = ()
    erp_table: str | None = None
    erp_condition: str = "true"
    # ERP rows alike in ``erp`` are shown once, with their number under this name
    count_alike: str | None = None
    # the number of ERP rows behind all elements with the same asset code is shown under this name
    count_code: str | None = None
    # operators can open these elements, which are then marked as left out of the answer
    can_open: bool = False
    # all of these names in the map's order, if it is another than the above
    order: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.own, *self.erp, *filter(None, (self.count_alike, self.count_code)))


LAYER_ATTRIBUTES = {
    "pipe_sections": LayerAttributes(("street_name", "codice_sap", "id_diametro_value", "id_materiale_value", "profondita")),
    "isolation_devices": LayerAttributes(
        ("codice_sap",), ("sap_indirizzo", "sap_id_valvola"), "erp_valve_records",
        can_open=True, order=("sap_indirizzo", "sap_id_valvola", "codice_sap"),
    ),
    "network_components": LayerAttributes(
        ("codice_sap",), ("sap_indirizzo",), "erp_valve_records", count_alike="cont", order=("sap_indirizzo", "codice_sap", "cont")
    ),
    "service_points": LayerAttributes(
        ("codice_sap",), ("sap_indirizzo", "sap_num_sst", "sap_vol"), "erp_service_records", "sap_num_sst IS NOT NULL",
        count_code="somma", order=("sap_indirizzo", "sap_num_sst", "codice_sap", "sap_vol", "somma"),
    ),
    "installations": LayerAttributes(("street_name", "nomeasset", "descrizione")),
}


def title(tipo: str) -> str:
    """A type's name as the map's legend shows it."""
    return " ".join(word if word == "di" else word.capitalize() for word in tipo.split())


# Classes of the asset register used by the component report, per layer.
CLASS_PREFIX = {
    "isolation_devices": "fcl_h_isolation_device_",
    "network_components": "fcl_h_component_",
    "installations": "fcl_h_installation_",
}

# Coordinate systems a request may use.
KNOWN_SRS = ("EPSG:25832", "EPSG:3857", "EPSG:4326", "EPSG:3003", "EPSG:900913")
NETWORK_SRS = "EPSG:25832"
