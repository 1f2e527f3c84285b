"""Domain constants used by the source systems: states, actors, roles, categories and events."""

# The states of a live order, in lifecycle order.
STAGES = (
    "procesando",
    "en_preparacion",
    "cocina_completa",
    "empaquetando",
    "pedido_en_camino",
    "entrega_delivery",
    "recibido",
)
PLACED, PREPARING, COOKED, PACKING, ON_THE_WAY, HANDED_OVER, DELIVERED = STAGES
FAILED = "fallido"
FINAL_STATES = (DELIVERED, FAILED)

# The shorter lifecycle used by legacy orders and bulk-load documents.
LEGACY_STAGES = ("procesando", "cocinando", "empacando", "enviando", "recibido")

# Mapping from legacy states to the equivalent live stages.
LEGACY_TO_LIVE_STAGE = {
    "cocinando": COOKED,
    "empacando": PACKING,
    "enviando": ON_THE_WAY,
}

# The stages that can be rejected, and the state of the marker row that records each retry.
KITCHEN_MARKER = "procesando"
DELIVERY_MARKER = "enviando"
RETRY_MARKERS = {PREPARING: KITCHEN_MARKER, ON_THE_WAY: DELIVERY_MARKER}

# Display labels for dashboard states, and the mapping from stored states to dashboard states.
DASHBOARD_LABELS = {
    "pendiente": "Pendiente",
    "en_preparacion": "En Preparación",
    "en_cocina": "En Cocina",
    "empaquetado": "Empaquetado",
    "en_delivery": "En Delivery",
    "entregado": "Entregado",
    "cancelado": "Cancelado",
}
DASHBOARD_STATE_MAP = {
    "procesando": "pendiente",
    "cocina_completa": "en_cocina",
    "cocinando": "en_cocina",
    "empaquetando": "empaquetado",
    "empacando": "empaquetado",
    "pedido_en_camino": "en_delivery",
    "entrega_delivery": "en_delivery",
    "enviando": "en_delivery",
    "recibido": "entregado",
    "fallido": "cancelado",
}

# System actors, and the placeholder for a missing actor or store.
SYSTEM = "SYSTEM"
SYSTEM_RETRY = "SYSTEM_RETRY"
UNKNOWN = "UNKNOWN"

# User account roles and staff roles.
USER_ROLES = ("Cliente", "Gerente", "Admin")
CUSTOMER, MANAGER, ADMIN = USER_ROLES
STAFF_ROLES = ("Repartidor", "Cocinero", "Despachador")

# Product categories on the menu.
CATEGORIES = (
    "Entradas",
    "Sopas",
    "Ensaladas",
    "Arroces",
    "Pastas",
    "Parrillas",
    "Pescados",
    "Guisos",
    "Bocadillos",
    "Vegetales",
    "Combos",
    "Infantil",
    "Postres",
    "Bebidas",
    "Salsas",
    "Desayunos",
)

# Event bus sources, types and statuses for the events that start or advance an order.
START_SOURCE = "pedidos"
START_TYPE = "CrearPedido"
ADVANCE_SOURCES = ("cocina", "delivery", "cliente")
ADVANCE_TYPES = (
    "EnPreparacion",
    "CocinaCompleta",
    "Empaquetado",
    "PedidoEnCamino",
    "EntregaDelivery",
    "ConfirmarPedidoCliente",
)
STAFF_SOURCES = ("cocina", "delivery")
ACCEPTED, REJECTED = "ACEPTADO", "RECHAZADO"
