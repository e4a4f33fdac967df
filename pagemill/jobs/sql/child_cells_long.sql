SELECT expediente, ord, 'Firmantes.Firmante' AS column_name, firmante AS cell FROM bill_signers
UNION SELECT expediente, ord, 'Firmantes.Distrito', distrito FROM bill_signers
UNION SELECT expediente, ord, 'Firmantes.Bloque', bloque FROM bill_signers
UNION SELECT expediente, ord, 'Giros.Comision', comision FROM bill_referrals
UNION SELECT expediente, ord, 'Tramites.Camara', camara FROM bill_steps
UNION SELECT expediente, ord, 'Tramites.Movimiento', movimiento FROM bill_steps
UNION SELECT expediente, ord, 'Tramites.Fecha', fecha FROM bill_steps
UNION SELECT expediente, ord, 'Tramites.Resultado', resultado FROM bill_steps
