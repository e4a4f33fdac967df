"""Chamber and procedure step names used by the jobs, spelled as on the source site."""

LOWER_CHAMBER = "Diputados"
UPPER_CHAMBER = "Senado"

REPORT = "Dictamen"
APPROVAL = "Aprobado"
# Steps that end a committee's review of a bill.
TERMINAL_STEPS = (REPORT, "Archivado", "Retirado")
