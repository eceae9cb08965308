SELECT * FROM outputs WHERE address = '{1DonationDesk0Xk7Qm2VxR9pLw4ZsN8c}'
