"""Operations dashboard metrics: velocity, volume, risk and capacity."""
