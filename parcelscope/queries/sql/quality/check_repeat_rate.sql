-- uses: repeat_rate_by_basis
SELECT repeat_pct AS repeat_rate_pct FROM repeat_rate_by_basis WHERE basis = 'delivered'
