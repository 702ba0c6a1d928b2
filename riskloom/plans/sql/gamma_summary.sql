-- uses: options_features
SELECT row_number() OVER (ORDER BY date DESC, ticker) AS position, ticker, date, gamma_level,
       round(gamma_exposure::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS gamma_exp,
       round(iv_rank::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS iv,
       round(put_call_ratio::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pc_ratio,
       gamma_signal
FROM options_features
