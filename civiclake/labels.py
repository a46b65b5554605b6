"""Labels used in published tables. Dashboards match on these exact spellings."""

# "Not provided" placeholders for agencies, for boroughs and channels, and for free text.
NO_AGENCY = "NÃO INFORMADO"
NOT_PROVIDED = "Não informado"
NO_TEXT = "Não Informado"

# Status groups.
RESOLVED = "Resolvido"
CANCELLED = "Cancelado"
IN_PROGRESS = "Em andamento"
UNSPECIFIED = "Não especificado"

# Resolution time categories.
FAST = "Rápida"
MEDIUM = "Média"
SLOW = "Lenta"
