SELECT * FROM ranked_view WHERE rank <= 10
